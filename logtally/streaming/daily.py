"""A table of daily bookings per region that follows landed files and corrected city tables.

Every landed file is reduced once to bookings per city and day. A run joins only
these small counts to the newest city tables and appends the region days whose
number changed, so neither old bookings nor unchanged days are touched again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from logtally.operators.bookings import MICROS
from logtally.operators.regions import with_region
from logtally.session import scratch_path
from logtally.sources import read_table, read_table_stream
from logtally.streaming.common import BATCH_COL, JobPaths, committed, latest_per_key, read_output, run_batches, write_batch

BATCH = StructField(BATCH_COL, LongType())
CITY_DAYS = StructType([StructField("file", StringType()), StructField("value", LongType()), StructField("day", DateType()), StructField("n", LongType()), BATCH])
REGION_DAYS = StructType([StructField("region", StringType()), StructField("day", DateType()), StructField("bookings", LongType()), BATCH])


def take_in_bookings(spark: SparkSession, data_dir: str, paths: JobPaths, max_files_per_trigger: int | None = None) -> None:
    """Count the bookings of all newly landed files per city and UTC day; a file name counts once, whenever it lands again."""
    bookings = read_table_stream(spark, data_dir, "bookings", max_files_per_trigger)
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / F.lit(86_400 * MICROS)).cast("int"))
    rows = bookings.select(F.col("_metadata.file_name").alias("file"), "value", day.alias("day"))

    def count(batch: DataFrame, batch_id: int) -> None:
        taken = read_output(spark, paths.state, CITY_DAYS).where(F.col(BATCH_COL) < batch_id).select("file").distinct()
        counts = batch.groupBy("file", "value", "day").agg(F.count(F.lit(1)).alias("n"))
        write_batch(counts.join(taken, "file", "left_anti"), paths.state, batch_id)

    run_batches(rows, count, paths.checkpoint)


def region_days(spark: SparkSession, paths: JobPaths) -> DataFrame:
    """The daily table as it stands."""
    newest = latest_per_key(read_output(spark, paths.output, REGION_DAYS), ["region", "day"], ["bookings"])
    return newest.where("bookings > 0")


def correct_region_days(spark: SparkSession, paths: JobPaths, cities: DataFrame) -> None:
    """Append the region days whose bookings differ from the table's, with 0 for those that have none left."""
    per_city = read_output(spark, paths.state, CITY_DAYS).where(F.col("day").isNotNull()).groupBy("value", "day").agg(F.sum("n").alias("n"))
    now = per_city.join(cities.select(F.col("id").alias("value"), "region"), "value").select("region", "day", "n", F.lit(0).cast("long").alias("before"))
    before = region_days(spark, paths).select("region", "day", F.lit(0).cast("long").alias("n"), F.col("bookings").alias("before"))
    both = now.unionByName(before).groupBy("region", "day").agg(F.sum("n").alias("bookings"), F.sum("before").alias("before"))
    changed = both.where("bookings <> before").select("region", "day", "bookings")
    write_batch(changed, paths.output, len(committed(spark, f"{paths.output}/{BATCH_COL}=*")))


def daily_region_bookings(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the daily table in ``out_dir`` up to date with all landed bookings and the present city tables, and return it.

    Run it again with the same ``out_dir`` after files have landed, city tables
    were replaced, or a run has failed. One run at a time may write a table.
    Bookings without a timestamp belong to no day.
    """
    paths = JobPaths(spark, "daily_region_bookings", out_dir or scratch_path(spark, "daily_region_bookings"))
    take_in_bookings(spark, data_dir, paths, max_files_per_trigger)
    cities = with_region(read_table(spark, data_dir, "cities_population"), read_table(spark, data_dir, "cities_regions"))
    correct_region_days(spark, paths, cities)
    return region_days(spark, paths)

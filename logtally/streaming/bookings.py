"""Streaming sliding-window booking counts per region, and the whole region job."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from logtally.operators.bookings import windows_from_slots
from logtally.operators.growth import project_growth
from logtally.operators.ordered import materialize
from logtally.operators.regions import distinct_cities, region_report, with_region
from logtally.session import scratch_path
from logtally.sources import read_delimited_table, read_table, read_table_stream, write_table
from logtally.streaming.common import JobPaths, latest_per_key, read_output, run_batches, write_batch

SLOTS_SCHEMA = StructType([StructField("region", StringType()), StructField("slot", LongType()), StructField("n", LongType())])
SIZE_S, SLIDE_S = 30, 5  # seconds of a window, and between the starts of two


def rate_bookings(spark: SparkSession, rows_per_second: int = 100) -> DataFrame:
    """A clock-driven stand-in booking stream: ``rows_per_second`` rows with a running counter as the booked id."""
    return spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load().select("timestamp", "value")


def streamed_slots(bookings: DataFrame, cities: DataFrame, slide_s: int = SLIDE_S, watermark: str | None = None) -> DataFrame:
    """Stream-static join to cities with a region, then counts per region and slot of ``slide_s`` seconds.

    Sliding windows are sums of slots, so a booking changes one count in the
    state instead of one for each window around it. ``cities`` is
    :func:`logtally.operators.regions.with_region`. With no watermark every slot
    is kept for ever and late rows always count; a watermark bounds the state
    and drops rows later than it.
    """
    joined = bookings.join(cities.select(F.col("id").alias("value"), "region"), "value", "inner")
    if watermark:
        joined = joined.withWatermark("timestamp", watermark)
    counts = joined.groupBy("region", F.window("timestamp", f"{slide_s} seconds").alias("w")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select("region", F.floor(F.unix_seconds("w.start") / slide_s).cast("long").alias("slot"), "n")


def start_booking_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    watermark: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    cities: DataFrame | None = None,
) -> StreamingQuery:
    """Start keeping booking counts per region, from which :func:`current_counts` makes sliding windows.

    Each trigger writes the slots whose count changed (update mode) to its
    own folder; the checkpoint holds the counts, so a restart resumes
    without losing or double-counting bookings. The cities are matched to regions
    once, at the start. The query runs until it is stopped, or to the end of the
    present input with ``available_now``.
    """
    paths = JobPaths(spark, "booking_counts", out_dir)
    if cities is None:
        cities = with_region(read_table(spark, data_dir, "cities_population"), read_table(spark, data_dir, "cities_regions"))
    bookings = read_table_stream(spark, data_dir, "bookings", max_files_per_trigger)
    counts = streamed_slots(bookings, materialize(cities), watermark=watermark)

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, paths.output, batch_id)

    return run_batches(counts, emit, paths.checkpoint, available_now, output_mode="update")


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The present count of every (region, window) with a booking."""
    emitted = read_output(spark, JobPaths(spark, "booking_counts", out_dir).output, StructType([*SLOTS_SCHEMA.fields, StructField("batch_id", LongType())]))
    return windows_from_slots(latest_per_key(emitted, ["region", "slot"], ["n"]), "region", SIZE_S, SLIDE_S)


def stream_booking_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, watermark: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Count all bookings that have landed so far, as a stream; return the current counts."""
    out_dir = out_dir or scratch_path(spark, "booking_counts")
    start_booking_counts(spark, data_dir, out_dir, watermark, max_files_per_trigger, available_now=True)
    return current_counts(spark, out_dir)


def booking_counts_watermarked(spark: SparkSession, data_dir: str, watermark: str = "10 minutes", out_dir: str | None = None) -> DataFrame:
    """Windowed counts with an event-time watermark: bounded state, bookings later than the watermark dropped."""
    return stream_booking_counts(spark, data_dir, out_dir, watermark=watermark)


def run_region_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: int = 100_000_000,
    delimited: bool = False,
    available_now: bool = True,
) -> DataFrame:
    """The whole region job: region report and growth totals written, then the windowed booking counts.

    With ``delimited`` the city and region files are semicolon-separated text
    (``cities_population.csv`` and ``cities_regions.csv``). The booking counts end
    with the present input; without ``available_now`` they run on, and
    ``spark.streams.active`` lists their query.
    """
    out_dir = out_dir or scratch_path(spark, "region_job")
    read = read_delimited_table if delimited else read_table
    population, regions = read(spark, data_dir, "cities_population"), read(spark, data_dir, "cities_regions")
    matched = materialize(with_region(population, regions))
    write_table(region_report(matched), f"{out_dir}/report/region_report")
    write_table(project_growth(distinct_cities(population), threshold), f"{out_dir}/report/growth_totals")
    start_booking_counts(spark, data_dir, f"{out_dir}/booking_counts", available_now=available_now, cities=matched)
    return spark.read.parquet(f"{out_dir}/report/region_report")


def main(argv: list[str]) -> None:
    """``python -m logtally.streaming.bookings MASTER DATA_DIR OUT_DIR``."""
    from logtally.session import build_session

    master, data_dir, out_dir = argv[1], argv[2], argv[3]
    spark = build_session(master, "region-job")
    run_region_job(spark, data_dir, out_dir).show(truncate=False)


if __name__ == "__main__":
    main(sys.argv)

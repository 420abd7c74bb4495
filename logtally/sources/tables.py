"""Readers and writers for the landed tables, always with declared schemas."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logtally.operators.ordered import materialize
from logtally.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table of ``data_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one landed table as a stream of Parquet files with its declared schema.

    ``data_dir/name.parquet`` may be a single file or a folder that keeps
    receiving files; each new file is picked up once.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    # A stream source lists a folder: watch the data folder for this one file name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _line_breaks(spark: SparkSession, path: str, sep: str) -> tuple[bool, bool]:
    """Whether a field may hold a line break (some line has a quote left after its complete quoted fields are taken out), and whether lines end in a bare CR."""
    line = F.regexp_replace("value", '""', "")
    rest = F.regexp_replace(line, f'(^|{re.escape(sep)})"[^"]*"(?={re.escape(sep)}|$)', "$1")
    return tuple(map(bool, spark.read.text(path, lineSep="\n").agg(F.max(rest.contains('"')), F.max(F.col("value").rlike(r"\r[^\r]"))).first()))


def records_of(spark: SparkSession, path: str, sep: str = ";", header: bool = True) -> DataFrame:
    """The records of delimited text files as one text ``value`` each, line breaks in quoted fields included.

    Files are split by Spark as usual, so a task doesn't know whether its first
    line lies inside a quoted field. For each line it finds how the line ends if
    it begins outside a field, and if it begins inside one. Most lines end the
    same way in both cases; others change the state or keep it. So the state
    before a line follows from the last line that set it and the number of
    changes since, and those are carried from piece to piece.
    """
    here = {"file": F.col("_metadata.file_path"), "piece": F.col("_metadata.file_block_start"), "line": F.monotonically_increasing_id()}
    lines = spark.read.text(path, lineSep="\n").select("value", *[c.alias(name) for name, c in here.items()])

    def ends_inside(text: Column) -> Column:
        """Whether text that begins outside a field, without doubled quotes, leaves a quoted one open."""
        rest = F.regexp_replace(text, f'(^|{re.escape(sep)})"[^"]*"(?={re.escape(sep)}|\\r?$)', "$1")
        return rest.rlike(f'(^|{re.escape(sep)})"').cast("int")

    text = F.replace("value", F.lit('""'), F.lit(""))
    inside = F.when(text.contains('"'), ends_inside(F.regexp_replace(text, '^[^"]*"', ""))).otherwise(1)
    lines = lines.withColumns({"from_outside": ends_inside(text), "from_inside": inside})
    changes = (F.col("from_outside") > F.col("from_inside")).cast("int")
    order = Window.partitionBy("file", "piece").orderBy("line")
    earlier_pieces = Window.partitionBy("file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    counted = lines.withColumns({"changed": F.sum(changes).over(order), "nth": F.row_number().over(order)})
    # A line that sets the state stores it less the changes up to there.
    sets = F.when(F.col("from_outside") == F.col("from_inside"), F.pmod(F.col("from_outside") - F.col("changed"), F.lit(2)))
    counted = materialize(counted.select("file", "piece", "line", "nth", "value", "from_outside", "changed", F.last(sets, ignorenulls=True).over(order).alias("set")))

    ends = counted.groupBy("file", "piece").agg(F.max("changed").alias("changed"), F.max_by("set", "line").alias("set"))
    ends = ends.withColumn("all_changed", F.coalesce(F.sum("changed").over(earlier_pieces), F.lit(0)))
    own = F.when(F.col("set").isNotNull(), F.pmod(F.col("set") - F.col("all_changed"), F.lit(2)))
    ends = ends.select("file", "piece", "all_changed", own.alias("own"))
    entry = F.pmod(F.coalesce(F.last("own", ignorenulls=True).over(earlier_pieces), F.lit(0)) + F.col("all_changed"), F.lit(2))
    entries = ends.select("file", "piece", entry.alias("entry"))
    after = F.pmod(F.coalesce("set", "entry") + F.col("changed"), F.lit(2))
    stated = counted.join(entries, ["file", "piece"]).withColumn("after", after)
    stated = stated.withColumn("starts", F.coalesce(F.lag("after").over(order), "entry") == 0)
    if header:
        stated = stated.where("piece > 0 or nth > 1")
    start = F.when(F.col("starts"), F.struct("piece", "line"))
    found = materialize(stated.select("file", "piece", "line", "value", (F.col("starts") & (F.col("from_outside") == 0)).alias("whole"), F.last(start, ignorenulls=True).over(order).alias("start")))

    # A piece can begin with lines of a record that started in an earlier one.
    last = found.groupBy("file", "piece").agg(F.max("start").alias("last"))
    last = last.select("file", "piece", F.max("last").over(earlier_pieces).alias("open"))
    parts = found.where("not whole").join(last, ["file", "piece"])
    grouped = parts.groupBy("file", F.coalesce("start", "open").alias("start")).agg(F.sort_array(F.collect_list(F.struct("piece", "line", "value"))).alias("lines"))
    records = found.where("whole").select("value").union(grouped.select(F.array_join("lines.value", "\n")))
    return records.select(F.regexp_replace("value", r"\r$", "").alias("value")).where("value <> ''")


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ";", header: bool = True) -> DataFrame:
    """CSV scan with a header, a delimiter and a declared schema.

    Fields are bound by position; a malformed number becomes null rather
    than failing the job, so validation can quarantine the row later. Quoted
    fields may hold separators, line breaks and doubled quotes. Large files are
    read by many tasks, also if fields hold line breaks (:func:`records_of`);
    only files whose lines end in a bare CR take one task each.
    """
    in_fields, bare = _line_breaks(spark, path, sep)
    # An empty field takes nullValue and a quoted empty one is empty text; with the default they would both be null.
    options = {"sep": sep, "mode": "PERMISSIVE", "escape": '"', "nullValue": "\0"}
    if in_fields and not bare:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        return records_of(spark, path, sep, header).select(F.from_csv("value", columns, options).alias("row")).select("row.*")
    return spark.read.schema(schema).options(**options).csv(path, header=header, multiLine=bare)


def read_delimited_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``data_dir/name.csv`` (semicolon-separated text, one file or a folder) with the table's declared schema."""
    return read_delimited(spark, f"{data_dir.rstrip('/')}/{name}.csv", schemas.TABLES[name])


def read_log(spark: SparkSession, path: str, schema: StructType, streaming: bool = False) -> DataFrame:
    """Read an event log (Parquet) with a declared schema, as a batch or a stream."""
    if streaming:
        return spark.readStream.schema(schema).parquet(path)
    return spark.read.schema(schema).parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write a result table as Parquet; by default an existing folder is an error, never replaced."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_telemetry(spark: SparkSession, path: str, topics: list[str] | None = None, streaming: bool = False) -> DataFrame:
    """Landed weather messages (seq, city, payload) of the weather topics, or of the listed ``topics`` only.

    Weather topics are ``/smartcity/<name>`` with no further ``/``; the city is
    the name as written in the topic. The payload stays JSON text for
    :func:`logtally.operators.weather.parse_telemetry`-style parsing.
    """
    reader = spark.readStream if streaming else spark.read
    raw = reader.schema(schemas.TELEMETRY).parquet(path)
    weather = raw.where(F.col("topic").rlike(r"^/smartcity/[^/]+$"))
    if topics is not None:
        weather = weather.where(F.col("topic").isin(list(topics)))
    return weather.select("seq", F.substring_index(F.col("topic"), "/", -1).alias("city"), "payload")

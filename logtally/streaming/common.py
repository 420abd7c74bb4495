"""Building blocks of the streaming jobs: running a query, per-batch outputs and versioned state.

Jobs that keep state across the whole log (a global mean, a rolling frame,
a gate) process each micro-batch with the distributed batch operators inside
``foreachBatch`` and keep that state as small tables, one version per batch
id. Batch ``b`` reads version ``b - 1`` and writes version ``b`` and its own
output folder. Spark replays an uncommitted batch with the same id and data
after a failure or restart. Every batch is written once: a replay that finds it
committed leaves it as it is, and otherwise writes a new attempt beside the
unfinished one, which readers never see. Outputs are emitted once and state
never counts a batch twice, and nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from logtally.session import scratch_path

BATCH_COL = "batch_id"
LATEST = 1 << 60  # a batch id after all others


class JobPaths:
    """Checkpoint, output and state folders of one streaming job."""

    def __init__(self, spark: SparkSession, name: str, out_dir: str | None = None):
        self.root = (out_dir or scratch_path(spark, name)).rstrip("/")
        self.checkpoint = f"{self.root}/checkpoint"
        self.output = f"{self.root}/output"
        self.state = f"{self.root}/state"


def run_batches(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    output_mode: str | None = None,
    await_end: bool = True,
) -> StreamingQuery:
    """Start ``stream`` with ``process`` called on every micro-batch; wait for it when ``available_now``."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if output_mode:
        writer = writer.outputMode(output_mode)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now and await_end:
        query.awaitTermination()
    return query


def run_to_files(rows: DataFrame, paths: JobPaths, available_now: bool = False, partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Append a stream's rows to Parquet files under ``paths.output``, each exactly once.

    Spark's file sink lists the files of a batch when it commits, and readers
    see only listed ones. The query runs until it is stopped, or to the end of the
    present input with ``available_now``.
    """
    writer = rows.writeStream.format("parquet").option("path", paths.output).option("checkpointLocation", paths.checkpoint).partitionBy(*partition_by)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def newest_version(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row with the highest ``version`` of each key, from a stream that corrects what it has emitted."""
    values = [c for c in rows.columns if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "version").alias("newest"))
    return newest.select(*keys, *[F.col(f"newest.{v}").alias(v) for v in values if v != "version"])


def start_updates(df: DataFrame, fmt: str = "console", checkpoint: str | None = None, options: dict | None = None) -> StreamingQuery:
    """Start a streaming aggregate that emits only the groups changed in each trigger (update mode)."""
    writer = df.writeStream.outputMode("update").format(fmt).options(**(options or {}))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()


def write_once(df: DataFrame, path: str) -> None:
    """Write ``df`` below ``path`` unless an earlier attempt already committed it there.

    Each attempt has a folder of its own and readers only see committed ones,
    so files that a crash left behind neither count nor need to be removed.
    """
    if not committed(df.sparkSession, path):
        df.write.parquet(f"{path}/attempt={uuid.uuid4().hex}")


def committed(spark: SparkSession, pattern: str) -> list[str]:
    """Folders of the committed attempts below the paths that match ``pattern``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{pattern}/attempt=*/_SUCCESS")
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return [str(status.getPath().getParent()) for status in found or []]


def write_batch(df: DataFrame, output: str, batch_id: int) -> None:
    """Write one batch's rows to its own folder, once per batch id."""
    write_once(df, f"{output}/{BATCH_COL}={batch_id}")


def read_output(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    """All rows emitted so far (empty with ``schema`` when nothing was emitted)."""
    batches = committed(spark, f"{output}/{BATCH_COL}=*")
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", output).parquet(*batches).drop("attempt")


def latest_per_key(emitted: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The most recently emitted values of each key (the highest batch id wins)."""
    latest = emitted.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_COL).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


class VersionedState:
    """A state table with one version per batch id."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _version(self, batch_id: int) -> str:
        return f"{self.path}/v{batch_id:012d}"

    def last(self, before: int | None = None) -> int | None:
        """The latest batch id that stored a version, of those before ``before`` if given."""
        versions = [int(folder.rsplit("/", 2)[1][1:]) for folder in committed(self.spark, f"{self.path}/v*")]
        return max((v for v in versions if before is None or v < before), default=None)

    def before(self, batch_id: int) -> DataFrame:
        """The state as it stood before batch ``batch_id`` (empty before the first batch)."""
        previous = self.last(batch_id)
        return self.spark.createDataFrame([], self.schema) if previous is None else self.at(previous)

    def at(self, batch_id: int) -> DataFrame:
        """The version written by batch ``batch_id``."""
        return self.spark.read.schema(self.schema).parquet(*committed(self.spark, self._version(batch_id)))

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Store the state after batch ``batch_id`` and return it as read back."""
        write_once(df.select(*[f.name for f in self.schema.fields]), self._version(batch_id))
        return self.at(batch_id)


class AppendLog:
    """Append-only state: each batch adds its rows in its own folder, once."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def before(self, batch_id: int) -> DataFrame:
        """All rows appended by batches before ``batch_id``."""
        rows = read_output(self.spark, self.path, StructType([*self.schema.fields, StructField(BATCH_COL, LongType())]))
        return rows.where(F.col(BATCH_COL) < F.lit(batch_id)).select(*self.schema.fieldNames())

    def append(self, batch_id: int, df: DataFrame) -> None:
        write_once(df.select(*self.schema.fieldNames()), f"{self.path}/{BATCH_COL}={batch_id}")


def high_mark(state: VersionedState, batch_id: int) -> int | None:
    """The highest seq processed before ``batch_id`` (None before any)."""
    return state.before(batch_id).agg(F.max("high_seq").alias("m")).first()["m"]


def advance_mark(state: VersionedState, batch_id: int, previous: int | None, fresh: DataFrame) -> None:
    """Store the highest seq processed after ``batch_id``."""
    top = fresh.agg(F.max("seq").alias("m")).first()["m"]
    values = [v for v in (previous, top) if v is not None]
    state.write(batch_id, state.spark.createDataFrame([(max(values) if values else None,)], state.schema))


def set_aside_stale(batch: DataFrame, mark: int | None, root: str, batch_id: int) -> None:
    """Write the batch's rows at or below the highest seq already processed to ``root/stale``.

    Such rows are redelivered copies or records that arrived after later
    ones; the stream does not count them again, and keeps them for
    inspection instead of dropping them silently. Written once per batch id.
    """
    if mark is None:
        return
    stale = batch.where(F.col("seq") <= F.lit(mark))
    if stale.limit(1).count():
        write_once(stale, f"{root}/stale/{BATCH_COL}={batch_id}")


class InOrder:
    """Merges several logs into one order of ``seq``, however far apart they arrive.

    A row is released once every log has passed its seq; until then it waits in
    a state table. :meth:`flush_id` names the batch that releases the rest when
    the input has ended. Stream batch ``b`` has the id ``2 * b`` here, so that a
    flush fits between two of them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, kinds: Sequence[str]):
        self.kinds = list(kinds)
        self.waiting = VersionedState(spark, f"{path}/waiting", schema)
        marks = StructType([StructField("kind", StringType()), StructField("high_seq", LongType())])
        self.marks = VersionedState(spark, f"{path}/marks", marks)
        self.cached: list[DataFrame] = []

    def release(self, batch: DataFrame | None, batch_id: int, root: str) -> DataFrame:
        """Rows that are due at ``batch_id``, repeated ones once; all that wait if ``batch`` is None.

        Rows at or below the seq released before are set aside as stale.
        """
        for earlier in self.cached:
            earlier.unpersist()
        self.cached = [] if batch is None else [batch.persist()]
        marks = dict(map(tuple, self.marks.before(batch_id).collect()))
        released = marks.get("released")
        rows = self.waiting.before(batch_id)
        if batch is not None:
            set_aside_stale(batch, released, root, batch_id)
            for kind, top in batch.groupBy("kind").agg(F.max("seq")).collect():
                marks[kind] = max(top, marks.get(kind, top))
            rows = rows.unionByName(batch.select(*rows.columns))
            if released is not None:
                rows = rows.where(F.col("seq") > released)
        tops = [marks.get(kind) for kind in self.kinds]
        if batch is None:
            due = max((top for top in tops if top is not None), default=None)
        else:
            due = None if None in tops else min(tops)
        if due is not None:
            marks["released"] = due if released is None else max(due, released)
        rows = rows.dropDuplicates(["seq"]).persist()
        self.cached.append(rows)
        is_due = F.lit(False) if due is None else F.col("seq") <= due
        self.waiting.write(batch_id, rows.where(~is_due))
        self.marks.write(batch_id, self.marks.spark.createDataFrame(list(marks.items()), self.marks.schema))
        return rows.where(is_due)

    def ahead(self) -> DataFrame:
        """Rows that still wait for a slower log."""
        return self.waiting.before(LATEST)

    def flush_id(self) -> int | None:
        """Id of the batch that may release the rest; None if no batch has run or the last one was such a flush."""
        last = self.marks.last()
        return None if last is None or last % 2 else last + 1

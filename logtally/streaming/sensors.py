"""Streaming sensor server: rolling mean over all senders, sender registry and alert delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from logtally.operators import sensors as sn
from logtally.sources import read_table_stream
from logtally.streaming.common import JobPaths, VersionedState, advance_mark, high_mark, read_output, run_batches, set_aside_stale, write_batch

TAIL_SCHEMA = StructType([StructField("seq", LongType()), StructField("sender", StringType()), StructField("reading", LongType())])
ADMITTED_SCHEMA = StructType([StructField("sender", StringType()), StructField("first_seq", LongType())])
MARK_SCHEMA = StructType([StructField("high_seq", LongType())])
DELIVERY_SCHEMA = StructType([StructField("seq", LongType()), StructField("recipient", StringType()), StructField("mean", DoubleType())])


def alerts_batch(fresh: DataFrame, tail: DataFrame, admitted: DataFrame, n: int, threshold: float, cap: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(deliveries, new tail, new admitted) for one batch of new readings.

    The carried tail (the ``n - 1`` readings before the batch) completes the
    frames of the batch's first readings. Until ``cap`` senders are admitted,
    every sender seen is admitted, so the admitted set is the whole registry
    up to the cap and never needs more than ``cap`` rows.
    """
    combined = tail.unionByName(fresh)
    start = fresh.agg(F.min("seq").alias("m")).first()["m"]
    means = sn.rolling_mean(combined, n)
    alerts = means.where((F.col("seq") >= F.lit(start)) & (F.col("mean") > F.lit(threshold))).select("seq", "sender", "mean")
    newcomers = sn.first_seen(fresh, "sender").select("sender", "first_seq").join(admitted, "sender", "left_anti")
    admitted_now = sn.admit_first(admitted.unionByName(newcomers), "sender", cap).select("sender", "first_seq")
    deliveries = sn.fan_out_alerts(alerts, admitted_now)
    new_tail = combined.orderBy(F.col("seq").desc()).limit(max(n - 1, 0))
    return deliveries, new_tail, admitted_now


def start_alerts(readings: DataFrame, out_dir: str, n: int = 10, threshold: float = 19, cap: int = 10, available_now: bool = False) -> StreamingQuery:
    """Start delivering each alert of a stream of readings to the admitted senders known at that point.

    State per batch version: the last ``n - 1`` readings, the admitted senders
    (at most ``cap``) and the highest seq processed; all three are tiny.
    Readings at or below that seq are copies and are skipped. The query runs until
    it is stopped, or to the end of the present input with ``available_now``.
    """
    spark = readings.sparkSession
    paths = JobPaths(spark, "alerts", out_dir)
    tail_state = VersionedState(spark, f"{paths.state}/tail", TAIL_SCHEMA)
    adm_state = VersionedState(spark, f"{paths.state}/admitted", ADMITTED_SCHEMA)
    mark_state = VersionedState(spark, f"{paths.state}/mark", MARK_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        mark = high_mark(mark_state, batch_id)
        set_aside_stale(batch, mark, paths.root, batch_id)
        fresh = batch if mark is None else batch.where(F.col("seq") > F.lit(mark))
        fresh = fresh.select("seq", "sender", "reading").dropDuplicates(["seq"]).persist()
        if fresh.limit(1).count():
            deliveries, tail, admitted = alerts_batch(fresh, tail_state.before(batch_id), adm_state.before(batch_id), n, threshold, cap)
            write_batch(deliveries, paths.output, batch_id)
        else:
            tail, admitted = tail_state.before(batch_id), adm_state.before(batch_id)
        tail_state.write(batch_id, tail)
        adm_state.write(batch_id, admitted)
        advance_mark(mark_state, batch_id, mark, fresh)
        fresh.unpersist()

    return run_batches(readings, process, paths.checkpoint, available_now)


def stream_alerts(
    spark: SparkSession,
    data_dir: str,
    n: int = 10,
    threshold: float = 19,
    cap: int = 10,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the readings that have landed so far as a stream; return all alert deliveries."""
    paths = JobPaths(spark, "alerts", out_dir)
    start_alerts(read_table_stream(spark, data_dir, "readings", max_files_per_trigger), paths.root, n, threshold, cap, available_now=True)
    return read_output(spark, paths.output, DELIVERY_SCHEMA).select("seq", "recipient", "mean")

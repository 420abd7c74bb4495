"""Sensor readings: rolling means across all senders, alerts and their fan-out.

A reading is one distinct ``seq``; readings are unsigned and averaged as
given. A zero or null reading takes a slot in the frame but is not averaged;
a frame with nothing to average has a null mean and raises no alert.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.operators import ordered


def rolling_mean(readings: DataFrame, n: int = 10, by: Sequence[str] = (), rows_per_bucket: int = ordered.ROWS_PER_BUCKET) -> DataFrame:
    """Mean of each reading's frame: the reading and the ``n - 1`` before it (of all senders, or per ``by``)."""

    def aggs(w):
        return {"mean": F.avg(F.nullif(F.col("reading"), F.lit(0))).over(w.rowsBetween(-(n - 1), 0))}

    out = ordered.rolling(readings.select("seq", "sender", "reading"), "seq", n, aggs, by=by, rows_per_bucket=rows_per_bucket)
    return out.select("seq", "sender", "reading", F.col("mean").cast("double").alias("mean"))


def threshold_alerts(readings: DataFrame, n: int = 10, threshold: float = 19, rows_per_bucket: int = ordered.ROWS_PER_BUCKET) -> DataFrame:
    """Every reading after which the rolling mean is strictly above ``threshold`` (not only crossings)."""
    means = rolling_mean(readings, n, rows_per_bucket=rows_per_bucket)
    return means.where(F.col("mean") > F.lit(threshold)).select("seq", "sender", "mean")


def first_seen(log: DataFrame, member: str) -> DataFrame:
    """Distinct members with their first seq and number of distinct seq; members never leave."""
    return log.groupBy(member).agg(F.min("seq").alias("first_seq"), F.count_distinct("seq").alias("n_readings"))


def admit_first(registry: DataFrame, member: str, cap: int = 10) -> DataFrame:
    """The ``cap`` members seen first, ranked from 1.

    ``orderBy(...).limit(cap)`` keeps a top-``cap`` per task and merges them,
    so the result, and everything joined against it later, has at most
    ``cap`` rows.
    """
    top = registry.select(member, "first_seq").orderBy("first_seq").limit(cap)
    return top.select(member, "first_seq", F.row_number().over(Window.orderBy("first_seq")).cast("int").alias("rank"))


def fan_out_alerts(alerts: DataFrame, admitted: DataFrame, member: str = "sender") -> DataFrame:
    """Each alert goes to every admitted member already known at its seq, including its own sender.

    ``admitted`` has at most ``cap`` rows, so it is broadcast and the theta
    join runs map-side next to the alerts.
    """
    recipients = admitted.select(F.col(member).alias("recipient"), F.col("first_seq").alias("_first"))
    joined = alerts.join(F.broadcast(recipients), F.col("_first") <= F.col("seq"), "inner")
    return joined.select("seq", "recipient", "mean")


def alerts_per_recipient(deliveries: DataFrame) -> DataFrame:
    """Per recipient: number of alerts and the first and last alert seq."""
    return deliveries.groupBy("recipient").agg(
        F.count(F.lit(1)).alias("alerts"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
    )


def alert_episodes(readings: DataFrame, n: int = 10, threshold: float = 19, rows_per_bucket: int = ordered.ROWS_PER_BUCKET) -> DataFrame:
    """Runs of consecutive readings whose rolling mean is above ``threshold``.

    Each reading's episode number is the count of non-alerting readings
    before it (a running sum over the whole log in seq order), so the
    alerting readings of one run share it. One row per run: its first and
    last seq, the number of readings and the highest mean.
    """
    means = ordered.materialize(rolling_mean(readings, n, rows_per_bucket=rows_per_bucket))
    alerting = F.coalesce(F.col("mean") > F.lit(threshold), F.lit(False))
    flagged = means.select("seq", "mean", alerting.alias("_on"))
    counted = ordered.running_sums(flagged, "seq", {"_episode": F.when(F.col("_on"), F.lit(0)).otherwise(F.lit(1))}, rows_per_bucket=rows_per_bucket)
    runs = counted.where(F.col("_on")).groupBy("_episode").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("readings"), F.max("mean").alias("peak_mean")
    )
    return runs.select("first_seq", "last_seq", "readings", "peak_mean")

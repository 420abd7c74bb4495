"""A keyed, partitioned log: filtering, latest value per key and the mean of latest values.

A record is one distinct ``seq``; rows repeating a ``seq`` are redelivered
copies. Arrival order is ``seq``; the producer time ``ts`` plays no part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.operators import ordered

LOG_COLUMNS = ["seq", "key", "value", "partition", "offset", "ts"]


def records(log: DataFrame) -> DataFrame:
    """One row per distinct seq."""
    return log.dropDuplicates(["seq"])


def valid_records(log: DataFrame) -> DataFrame:
    """Records with a non-null key and a non-null value (a null value is not a deletion)."""
    return log.where(F.col("key").isNotNull() & F.col("value").isNotNull())


def split_valid(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean records, quarantined records with reason 'null_key' or 'null_value'), each record once."""
    recs = records(log)
    reason = F.when(F.col("key").isNull(), F.lit("null_key")).when(F.col("value").isNull(), F.lit("null_value"))
    tagged = recs.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def filter_above(log: DataFrame, threshold: int = 15) -> DataFrame:
    """Records whose value is strictly above ``threshold`` (null keys kept), fields unchanged.

    The filter runs before the deduplication, so only passing rows are shuffled.
    """
    passing = log.where(F.col("value") > F.lit(threshold))
    return records(passing).select("seq", "key", "value", "partition", "offset")


def forwarding_audit(topic: DataFrame, forwarded: DataFrame, threshold: int = 15) -> DataFrame:
    """Records for which a forwarded topic is wrong: lost, repeated, changed or forwarded by mistake.

    Both have ``seq``, ``key`` and ``value``. The forwarded topic should hold
    each record of ``topic`` above ``threshold`` once and unchanged, null keys
    included. ``expected`` is 1 or 0, ``found`` how often a seq was forwarded and
    ``changed`` how many of those differ from the record, all if there is none.
    Equal forwarded records are counted before the join, so a record repeated
    very often is no burden. A faultless topic gives no rows.
    """
    wanted = F.coalesce(F.col("value") > threshold, F.lit(False)).cast("long")
    records = topic.dropDuplicates(["seq"]).select("seq", F.struct("key", "value").alias("sent"), wanted.alias("wanted"))
    counted = forwarded.groupBy("seq", F.struct("key", "value").alias("got")).agg(F.count("*").alias("n"))
    same = F.coalesce(F.col("sent.key").eqNullSafe(F.col("got.key")) & F.col("sent.value").eqNullSafe(F.col("got.value")), F.lit(False)) & F.col("sent").isNotNull()
    n = F.coalesce("n", F.lit(0))
    audited = records.join(counted, "seq", "full").groupBy("seq").agg(
        F.coalesce(F.max("wanted"), F.lit(0)).alias("expected"), F.sum(n).alias("found"), F.sum(F.when(same, 0).otherwise(n)).alias("changed")
    )
    return audited.where("found <> expected or changed > 0")


def latest_by_key(log: DataFrame) -> DataFrame:
    """Per non-null key, value and seq of its highest-seq record with a non-null value.

    ``max_by`` is merged from partial aggregates, so a key holding a large
    share of the log is reduced inside every task before the shuffle, and
    redelivered copies cannot change the result.
    """
    latest = valid_records(log).groupBy("key").agg(F.max_by(F.struct("value", "seq"), "seq").alias("l"))
    return latest.select("key", F.col("l.value").alias("value"), F.col("l.seq").alias("seq"))


def mean_of_latest(log: DataFrame) -> DataFrame:
    """Number of keys and the mean of their latest values (null when there is no key)."""
    return latest_by_key(log).agg(F.count(F.lit(1)).alias("n_keys"), F.avg("value").cast("double").alias("mean"))


def next_offsets(log: DataFrame) -> DataFrame:
    """Per partition, the largest offset of any row plus one (filtered or invalid records included)."""
    return log.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"))


def merge_latest(table: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of log rows into a latest-value table (key, value, seq).

    The newer seq wins whatever the batch order, so merging a batch twice,
    or an older batch after a newer one, leaves the table unchanged.
    """
    incoming = valid_records(batch).select("key", "value", "seq")
    both = incoming if table is None else table.select("key", "value", "seq").unionByName(incoming)
    latest = both.groupBy("key").agg(F.max_by(F.struct("value", "seq"), "seq").alias("l"))
    return latest.select("key", F.col("l.value").alias("value"), F.col("l.seq").alias("seq"))


def latest_deltas(log: DataFrame, rows_per_bucket: int = ordered.ROWS_PER_BUCKET) -> DataFrame:
    """Per valid record: how it moves the sum of latest values (``ds``) and the key count (``dn``).

    ``ds`` is the value minus the key's previous latest value (0 for a new
    key) and ``dn`` is 1 for a key's first record. The previous value per key
    comes from :func:`logtally.operators.ordered.previous`, which splits hot
    keys across tasks.
    """
    recs = valid_records(log).select("seq", "key", "value")
    prev = ordered.previous(recs, "seq", ["value", "seq"], by=["key"], rows_per_bucket=rows_per_bucket, dedup=True)
    first = F.col("prev_seq").isNull()
    return prev.select(
        "seq",
        (F.col("value").cast("long") - F.when(first, F.lit(0)).otherwise(F.col("prev_value")).cast("long")).alias("ds"),
        F.when(first, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("dn"),
    )


def running_mean_of_latest(log: DataFrame, rows_per_bucket: int = ordered.ROWS_PER_BUCKET) -> DataFrame:
    """After every valid record, in seq order: keys seen so far and the mean of their latest values.

    The per-record deltas are narrow (three longs) and are checkpointed so
    the global running sums read them from storage instead of recomputing
    the per-key pass.
    """
    deltas = ordered.materialize(latest_deltas(log, rows_per_bucket))
    sums = ordered.running_sums(
        deltas, "seq", {"S": F.col("ds"), "N": F.col("dn")}, rows_per_bucket=rows_per_bucket, dedup=False
    )
    return sums.select("seq", "ds", "dn", "S", F.col("N").alias("n_keys"), (F.col("S") / F.col("N")).alias("mean"))


def mean_changes(log: DataFrame, rows_per_bucket: int = ordered.ROWS_PER_BUCKET) -> DataFrame:
    """Records after which the mean of latest values same from the mean just before; initial mean 0.

    Means compare exactly as fractions: S/N against (S - ds)/(N - dn) by cross
    multiplication in 38-digit decimals, so changes a float would hide count.
    """
    r = running_mean_of_latest(log, rows_per_bucket)
    dec = "decimal(38,0)"
    s, n = F.col("S").cast(dec), F.col("n_keys").cast(dec)
    ps, pn = (F.col("S") - F.col("ds")).cast(dec), (F.col("n_keys") - F.col("dn")).cast(dec)
    changed = F.when(pn == 0, s != 0).otherwise(s * pn != ps * n)
    return r.where(changed).select("seq", "mean")


def value_history(log: DataFrame, rows_per_bucket: int = ordered.ROWS_PER_BUCKET) -> DataFrame:
    """Per key, the periods [from_seq, to_seq) in which its value stayed the same.

    Each valid record is compared with the one before it of its key; a running
    count of changes numbers the periods. The record that starts a period also
    ends the one before it, so it counts towards both, and the current one has
    no ``to_seq``.
    """
    recs = ordered.cut(valid_records(log).select("seq", "key", "value"), "seq", ["key"], rows_per_bucket)
    prev = ordered.materialize(ordered.previous(recs, "seq", ["value"], by=["key"], rows_per_bucket=rows_per_bucket))
    marked = prev.withColumn("starts", F.when(F.col("prev_value").eqNullSafe(F.col("value")), 0).otherwise(1)).drop("prev_value")
    numbered = ordered.running_sums(marked, "seq", {"latest": F.col("starts")}, by=["key"], rows_per_bucket=rows_per_bucket)
    touched = numbered.withColumn("period", F.explode(F.sequence(F.col("latest") - F.col("starts"), "latest"))).where("period > 0")
    inside = F.col("period") == F.col("latest")
    periods = touched.groupBy("key", "period").agg(
        F.max(F.when(inside, F.col("value"))).alias("value"),
        F.min(F.when(inside, F.col("seq"))).alias("from_seq"),
        F.min(F.when(~inside, F.col("seq"))).alias("to_seq"),
        F.count_if(inside).alias("records"),
    )
    return periods.select("key", "value", "from_seq", "to_seq", "records")


def watermark_delays(
    log: DataFrame, kept_permille: Sequence[int] = (900, 990, 999, 1000), rows_per_bucket: int = ordered.ROWS_PER_BUCKET
) -> DataFrame:
    """Per share of records to keep: the watermark delay it takes, and the records still late then.

    A record is late by how far its ``ts`` lies behind the largest one that
    arrived before it. Records are counted per whole second of lateness, rounded
    up, so what is summed up in order is one row per second and not per record.
    """
    recs = records(log).select("seq", "ts")
    seen = ordered.running_max(recs, "seq", "ts", "_top", inclusive=False, rows_per_bucket=rows_per_bucket)
    late = F.greatest(F.lit(0), F.coalesce(F.unix_micros("_top") - F.unix_micros("ts"), F.lit(0)))
    seconds = F.call_function("div", late + 999_999, F.lit(1_000_000)).alias("delay_seconds")
    per_second = ordered.materialize(seen.groupBy(seconds).agg(F.count(F.lit(1)).alias("n")))
    total = F.lit(per_second.agg(F.sum("n")).first()[0]).cast("long")
    kept = ordered.running_sums(per_second, "delay_seconds", {"_kept": F.col("n")}, rows_per_bucket=rows_per_bucket)
    shares = kept.withColumn("kept_permille", F.explode(F.array(*[F.lit(k) for k in kept_permille])))
    enough = shares.where(F.col("_kept") * 1000 >= total * F.col("kept_permille"))
    best = enough.groupBy("kept_permille").agg(F.min(F.struct("delay_seconds", (total - F.col("_kept")).alias("late_records"))).alias("_b"))
    return best.select("kept_permille", "_b.delay_seconds", "_b.late_records")


def keyed_log_checks(log: DataFrame) -> DataFrame:
    """Five data-quality counts over a landed keyed log, one row per check (0 when clean)."""
    recs = records(log)
    rows = log.agg(F.count(F.lit(1)).alias("rows"))
    base = recs.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("key").isNull()).alias("null_key"),
        F.count_if(F.col("value").isNull()).alias("null_value"),
    )
    repeated = rows.select(F.lit("repeated_rows").alias("check"), F.col("rows").alias("n"))
    repeated = repeated.unionByName(base.select(F.lit("repeated_rows").alias("check"), (-F.col("records")).alias("n")))
    repeated = repeated.groupBy("check").agg(F.sum("n").alias("n"))
    clash = (
        recs.groupBy("partition", "offset")
        .agg(F.count(F.lit(1)).alias("c"))
        .agg(F.count_if(F.col("c") > 1).alias("n"))
        .select(F.lit("offset_clash").alias("check"), "n")
    )
    split = (
        recs.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.min("partition").alias("lo"), F.max("partition").alias("hi"))
        .agg(F.count_if(F.col("lo") != F.col("hi")).alias("n"))
        .select(F.lit("split_key").alias("check"), "n")
    )
    return (
        repeated.unionByName(base.select(F.lit("null_key").alias("check"), F.col("null_key").alias("n")))
        .unionByName(base.select(F.lit("null_value").alias("check"), F.col("null_value").alias("n")))
        .unionByName(clash)
        .unionByName(split)
        .select("check", F.col("n").cast("long").alias("n"))
    )

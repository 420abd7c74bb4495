"""Publish/subscribe matching with a hold-and-release gate.

Subscriptions, publications and gate switches share one arrival order
(``seq``). A publication made while the gate is off takes effect at once; one
made while it is on takes effect at the next switch-off, and stays held if
none follows. A released publication reaches every subscription to exactly
its topic made before the release; repeated subscriptions deliver twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.operators import ordered

SUBSCRIPTIONS_PER_RANGE = 10_000


def assign_worker(subs: DataFrame) -> DataFrame:
    """Worker 2 for an even key, worker 1 for an odd one (negative keys included)."""
    return subs.withColumn("worker", F.when(F.pmod(F.col("key"), F.lit(2)) == 0, F.lit(2)).otherwise(F.lit(1)).cast("int"))


def subscribers_by_topic(subs: DataFrame) -> DataFrame:
    """Per topic, its subscribers in subscription order, repeats kept."""
    lists = subs.groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("seq", "subscriber"))).alias("l"))
    return lists.select("topic", F.transform("l", lambda x: x.getField("subscriber")).alias("subscribers"))


def release_times(pubs: DataFrame, controls: DataFrame, rows_per_bucket: int = ordered.ROWS_PER_BUCKET) -> DataFrame:
    """Publications (one per seq) with ``release_seq``: own seq while the gate is off, else the next switch-off.

    Each switch first learns the next switch-off at or after it. Both then reach
    the publications in one pass over the merged log: between a publication and
    the last switch before it there is no other, so that switch's next
    switch-off is the publication's too.
    """
    off = F.when(~F.col("is_on"), F.col("seq"))
    switches = ordered.carry(controls.select("seq", "is_on"), "seq", off, "next_off", forward=False, rows_per_bucket=rows_per_bucket)
    c = switches.select("seq", F.struct("is_on", "next_off").alias("_switch"))
    p = pubs.dropDuplicates(["seq"]).select("seq", "topic", "value", F.lit(True).alias("_pub"))
    log = p.unionByName(c, allowMissingColumns=True)
    gate = ordered.carry(log, "seq", F.col("_switch"), "_gate", inclusive=False, rows_per_bucket=rows_per_bucket)
    release = F.when(F.coalesce("_gate.is_on", F.lit(False)), F.col("_gate.next_off")).otherwise(F.col("seq"))
    return gate.where(F.col("_pub")).select("seq", "topic", "value", release.alias("release_seq"))


def deliveries(released: DataFrame, subs: DataFrame, range_size: int = SUBSCRIPTIONS_PER_RANGE, rows_per_bucket: int = ordered.ROWS_PER_BUCKET) -> DataFrame:
    """One row per released publication and subscription to its topic made before the release.

    A topic's subscriptions are numbered in order of seq and cut into ranges of
    ``range_size``. A publication reaches the first so many of them, so it joins
    the ranges up to that number by topic and range. A topic with very many
    subscriptions is then as many groups as it has ranges, not one.
    """
    r = released.where(F.col("release_seq").isNotNull()).select(F.col("seq").alias("pub_seq"), "topic", "value", F.col("release_seq").alias("at"))
    s = subs.select(F.col("seq").alias("sub_seq"), "topic", "subscriber", F.col("seq").alias("at"))
    both = r.unionByName(s, allowMissingColumns=True)
    is_sub = F.col("sub_seq").isNotNull()
    earlier = {"earlier": F.when(is_sub, 1).otherwise(0).cast("long")}
    numbered = ordered.materialize(ordered.running_sums(both, "at", earlier, by=["topic"], inclusive=False, rows_per_bucket=rows_per_bucket))
    last = F.floor((F.col("earlier") - 1) / range_size)
    reached = numbered.where(~is_sub & (F.col("earlier") > 0)).select("pub_seq", "topic", "value", F.col("earlier").alias("reaches"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("range"))
    ranges = numbered.where(is_sub).select("sub_seq", "topic", "subscriber", "earlier", F.floor(F.col("earlier") / range_size).alias("range"))
    joined = reached.join(ranges, ["topic", "range"]).where(F.col("earlier") < F.col("reaches"))
    return joined.select("pub_seq", "sub_seq", "topic", "subscriber", "value")


def dead_letters(released: DataFrame, subs: DataFrame) -> DataFrame:
    """Released publications with no subscription to their topic before the release.

    Only each topic's first subscription matters, so subscriptions reduce to
    one row per topic before the join.
    """
    first = subs.groupBy("topic").agg(F.min("seq").alias("_first"))
    r = released.where(F.col("release_seq").isNotNull())
    joined = r.join(first, "topic", "left")
    return joined.where(F.col("_first").isNull() | (F.col("_first") >= F.col("release_seq"))).select("seq", "topic", "release_seq")


def dead_letters_per_worker(released: DataFrame, subs: DataFrame, workers: tuple[int, ...] = (1, 2)) -> DataFrame:
    """Per worker, the released publications it had no subscriber for, even if another worker delivered them."""
    first = assign_worker(subs).groupBy("topic", "worker").agg(F.min("seq").alias("_first"))
    r = released.where(F.col("release_seq").isNotNull()).select(
        "seq", "topic", "release_seq", F.explode(F.array(*[F.lit(w).cast("int") for w in workers])).alias("worker")
    )
    joined = r.join(first, ["topic", "worker"], "left")
    return joined.where(F.col("_first").isNull() | (F.col("_first") >= F.col("release_seq"))).select("seq", "worker", "topic")


def held(released: DataFrame) -> DataFrame:
    """Publications still held: made while the gate was on, with no later switch-off."""
    return released.where(F.col("release_seq").isNull()).select("seq", "topic", "value")


def deliveries_per_subscriber(released: DataFrame, subs: DataFrame, rows_per_bucket: int = ordered.ROWS_PER_BUCKET) -> DataFrame:
    """Per subscriber, number of deliveries and of distinct topics, without listing the deliveries.

    A subscription receives every publication of its topic released after
    it: the topic's released count minus those released before it, found by
    a running count per topic over subscriptions and releases in seq order.
    The work grows with publications plus subscriptions, not with their
    product.
    """
    # One row for all that a switch-off releases to a topic.
    r = released.where(F.col("release_seq").isNotNull()).groupBy("topic", F.col("release_seq").alias("at"))
    r = r.agg(F.count("*").alias("_rel")).withColumn("subscriber", F.lit(None).cast("string"))
    s = subs.select("topic", F.col("seq").alias("at"), F.lit(0).cast("long").alias("_rel"), "subscriber")
    both = ordered.materialize(r.unionByName(s))
    counted = ordered.running_sums(both, "at", {"_before": F.col("_rel")}, by=["topic"], inclusive=False, rows_per_bucket=rows_per_bucket)
    totals = both.groupBy("topic").agg(F.sum("_rel").alias("_total"))
    per_sub = counted.where(F.col("_rel") == 0).join(totals, "topic", "left")
    per_sub = per_sub.select("subscriber", "topic", (F.coalesce("_total", F.lit(0)) - F.col("_before")).alias("_n"))
    got = per_sub.where(F.col("_n") > 0)
    return got.groupBy("subscriber").agg(F.sum("_n").cast("long").alias("deliveries"), F.count_distinct("topic").alias("topics"))

"""Ordered scans that stay distributed: rolling frames, carries and prefix sums.

A window ordered by arrival number over a whole log (``Window.orderBy('seq')``
with no partition) runs in a single task, and a window partitioned by a key
runs a hot key in a single task. The functions here cut a long log into
ranges of (key, ``seq``) with about equally many rows ("buckets"), however
unevenly ``seq`` is spread, and run the window per (key, bucket). What a bucket
needs from the rows before it is small and is computed separately:

* a rolling frame of the last ``n`` rows needs only the ``n - 1`` rows just
  before the bucket (a "halo"), found with a top-k per bucket and a prefix
  over bucket sizes;
* a carry (last non-null value so far) needs only the last value of earlier
  buckets, and a prefix sum only their totals: one row per bucket, carried or
  summed over the bucket table and joined back.

Only a key that reaches over a cut needs any of this. There are fewer such keys
than buckets, so all tables built for them are small at any size of the log.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from logtally.session import ensure_checkpoint_dir

# Target number of rows sorted together in one task.
ROWS_PER_BUCKET = 1_000_000

# Most buckets. Spark samples at most a million rows to place range cuts, a hundred
# for each bucket; logs above ten billion rows get larger buckets instead of uneven ones.
MOST_BUCKETS = 10_000

BUCKET = "_bucket"
SPLIT = "_split"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a checkpoint in the shared checkpoint folder.

    Used where one ordered scan feeds another: each scan reads its input
    several times (bounds, buckets, halos), and without this every read would
    recompute the whole upstream plan. A lost executor re-reads the files
    instead of recomputing that plan.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _bucketed(df: DataFrame, order: str, by: Sequence[str], rows_per_bucket: int) -> tuple[DataFrame, bool]:
    """``df`` with ``_bucket`` and ``_split`` added, and whether any key (or the whole log) spans several buckets.

    A log of more than ``rows_per_bucket`` rows is range-partitioned by key
    and ``order``, and the partition number becomes the bucket. The result is
    checkpointed, because cuts are placed by sampling and every later step must
    see the same ones. ``_split`` marks rows of keys that reach over a cut: those
    that are the last key of one bucket and the first of the next. A log that
    :func:`cut` has prepared stays as it is.
    """
    if SPLIT in df.columns:
        return df, not df.where(SPLIT).isEmpty()
    by = list(by)
    n = df.count()
    if n <= rows_per_bucket:
        # Made from the order column, so that joins on it stay equi-joins.
        zero = F.coalesce(F.pmod(F.hash(order), F.lit(1)), F.lit(0)).cast("long")
        return df.withColumns({BUCKET: zero, SPLIT: F.lit(False)}), False
    buckets = min(-(-n // rows_per_bucket), MOST_BUCKETS)
    ranges = df.repartitionByRange(buckets, *by, order)
    ranges = materialize(ranges.withColumn(BUCKET, F.spark_partition_id().cast("long")))
    if not by:
        return ranges.withColumn(SPLIT, F.lit(True)), True
    key = F.struct(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(by)])
    edges = ranges.groupBy(BUCKET).agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    before = F.lag("_last").over(Window.orderBy(BUCKET))
    split_keys = edges.select("_first", (F.col("_first") == before).alias(SPLIT)).where(SPLIT).distinct()
    split_keys = materialize(split_keys.select("_first.*", SPLIT))
    if split_keys.isEmpty():
        return ranges.withColumn(SPLIT, F.lit(False)), False
    same = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(by)]
    marked = ranges.join(F.broadcast(split_keys), same, "left")
    return marked.select(*ranges.columns, F.coalesce(SPLIT, F.lit(False)).alias(SPLIT)), True


def assign_buckets(df: DataFrame, order: str, by: Sequence[str] = (), rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``_bucket``: consecutive ranges of key and ``order`` holding about ``rows_per_bucket`` rows."""
    return _bucketed(df, order, by, rows_per_bucket)[0].drop(SPLIT)


def cut(df: DataFrame, order: str, by: Sequence[str] = (), rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """``df`` cut into buckets for several scans by the same key and ``order``, which then don't each shuffle it to cut it anew.

    :func:`rolling` and :func:`previous` hand the cut on to the next scan.
    """
    return _bucketed(df, order, by, rows_per_bucket)[0]


def _columns(df: DataFrame) -> list[str]:
    """The columns of ``df`` without those of its cut."""
    return [c for c in df.columns if c not in (BUCKET, SPLIT)]


def _join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, matching null keys to each other (a null key is a key like any other here).

    Keys that cannot be null on either side (internal bucket numbers, or keys
    already filtered for nulls) use a plain equi-join, so a side already
    hash-partitioned on them is not shuffled again.
    """
    nullable = {f.name for f in left.schema.fields if f.nullable} | {f.name for f in right.schema.fields if f.nullable}
    safe = [k for k in keys if k in nullable and not k.startswith("_")]
    if not safe:
        return left.join(right, list(keys), how)
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [F.col(k) == F.col(f"_r_{k}") if k not in safe else F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def _partitioned(df: DataFrame, order: str, by: Sequence[str], dedup: bool) -> DataFrame:
    part = [*by, BUCKET]
    out = df.repartition(*part)
    if dedup:
        out = out.dropDuplicates([*part, order])
    return out


def _edge_rows(a: DataFrame, order: str, by: Sequence[str], k: int, cols: Sequence[str], first: bool, dedup: bool) -> DataFrame:
    """The first (or last) ``k`` distinct rows of every (key, bucket), with their rank ``_r`` from that end.

    ``a`` is the bucketed input before any shuffle: ``dense_rank() <= k`` lets
    Spark keep only the top rows of each bucket in every task before the
    exchange, so only about ``k`` rows per bucket and task are shuffled.
    """
    part = [*by, BUCKET]
    o = F.col(order) if first else F.col(order).desc()
    ranked = a.select(*cols, BUCKET, F.dense_rank().over(Window.partitionBy(*part).orderBy(o)).alias("_r"))
    ranked = ranked.where(F.col("_r") <= k)
    return ranked.dropDuplicates([*part, order]) if dedup else ranked


def _halo(cand: DataFrame, order: str, by: Sequence[str], before: int, cols: Sequence[str]) -> DataFrame:
    """Copies of the ``before`` rows preceding each (key, bucket), relabelled with that bucket.

    ``cand`` holds the last ``before`` rows of every bucket with ``_r`` = 1 for
    the newest. Numbering candidates per key in order, a bucket whose
    candidates start at index K needs candidates K - before .. K - 1; a short
    explode and an equi-join on K find them even when earlier buckets hold
    fewer than ``before`` rows. Every table here has at most ``before`` rows per
    bucket.
    """
    by = list(by)
    part = [*by, BUCKET]
    groups = cand.groupBy(*part).agg(F.count(F.lit(1)).alias("_take"))
    groups = groups.withColumn(
        "_K",
        F.coalesce(
            F.sum("_take").over(Window.partitionBy(*by).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    idx = F.col("_K") + F.col("_take") - F.col("_r")
    exploded = _join_keys(cand, groups, part).select(
        *cols, F.explode(F.sequence(idx + 1, idx + before)).alias("_target")
    )
    targets = groups.select(*by, F.col(BUCKET).alias("_tb"), F.col("_K").alias("_target"))
    return _join_keys(exploded, targets, [*by, "_target"]).select(*cols, F.col("_tb").alias(BUCKET))


def rolling(
    df: DataFrame,
    order: str,
    n: int,
    aggs: Callable[[WindowSpec], dict[str, Column]],
    by: Sequence[str] = (),
    rows_per_bucket: int = ROWS_PER_BUCKET,
    dedup: bool = True,
) -> DataFrame:
    """Add the columns of ``aggs(w)`` computed over frames reaching at most ``n - 1`` rows back.

    ``w`` is the window ordered by ``order`` within each key of ``by`` (the
    whole log when ``by`` is empty); ``aggs`` builds its frames from it, such
    as ``w.rowsBetween(-(n - 1), 0)`` for the row and the ``n - 1`` before it. With ``dedup``, rows repeating (key, order) count once.
    Rows at position ``n`` or later of their bucket, and all rows of keys that
    sit in one bucket, are final after one window. The first ``n - 1`` rows that
    other keys have in a bucket are recomputed in a small second window together
    with the halo of rows preceding the bucket.
    """
    by = list(by)
    cols = _columns(df)
    part = [*by, BUCKET]
    passing = [] if SPLIT in df.columns else [BUCKET, SPLIT]
    a, split = _bucketed(df, order, by, rows_per_bucket)
    b = _partitioned(a, order, by, dedup)
    w = Window.partitionBy(*part).orderBy(order)
    main = b.select(*cols, BUCKET, SPLIT, F.row_number().over(w).alias("_pos"), *[e.alias(k) for k, e in aggs(w).items()])
    if n <= 1 or not split:
        # Every key sits in one bucket, so every frame is complete after the one window.
        return main.drop("_pos", *passing)
    done = main.where(~F.col(SPLIT) | (F.col("_pos") >= n)).drop("_pos", *passing)
    a = a.where(SPLIT)
    heads = _edge_rows(a, order, by, n - 1, cols, True, dedup).select(*cols, BUCKET, F.lit(False).alias("_halo"))
    cand = _edge_rows(a, order, by, n - 1, cols, False, dedup)
    halo = _halo(cand, order, by, n - 1, cols).withColumn("_halo", F.lit(True))
    small = heads.unionByName(halo)
    fixed = small.select(*cols, BUCKET, F.lit(True).alias(SPLIT), "_halo", *[e.alias(k) for k, e in aggs(w).items()])
    fixed = fixed.where(~F.col("_halo")).drop("_halo", *passing)
    return done.unionByName(fixed)


def previous(
    df: DataFrame,
    order: str,
    values: Sequence[str],
    by: Sequence[str] = (),
    rows_per_bucket: int = ROWS_PER_BUCKET,
    dedup: bool = True,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<v>`` for each value column: its value on the previous row of the same key (lag 1)."""

    def lag1(w: WindowSpec) -> dict[str, Column]:
        # first() over a two-row frame is the previous row's value, or this row's on a key's first row.
        frame = w.rowsBetween(-1, 0)
        out = {f"{prefix}{v}": F.first(F.col(v)).over(frame) for v in values}
        out["_frame_rows"] = F.count(F.lit(1)).over(frame)
        return out

    out = rolling(df, order, 2, lag1, by, rows_per_bucket, dedup)
    for v in values:
        out = out.withColumn(f"{prefix}{v}", F.when(F.col("_frame_rows") == 2, F.col(f"{prefix}{v}")))
    return out.drop("_frame_rows")


def carry(
    df: DataFrame,
    order: str,
    value: Column,
    name: str,
    by: Sequence[str] = (),
    inclusive: bool = True,
    forward: bool = True,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    dedup: bool = False,
) -> DataFrame:
    """Add ``name``: the last non-null ``value`` at or before each row (``forward``), per key.

    With ``forward=False`` it is the first non-null value at or after the row.
    ``inclusive=False`` excludes the row itself. ``value`` may be a struct to
    carry several fields together.
    """
    by = list(by)
    cols = _columns(df)
    part = [*by, BUCKET]
    a, split = _bucketed(df, order, by, rows_per_bucket)
    a = a.withColumn("_v", value)
    b = _partitioned(a, order, by, dedup)
    o = F.col(order) if forward else F.col(order).desc()
    w = Window.partitionBy(*part).orderBy(o)
    w = w.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    local = b.select(*cols, BUCKET, F.last("_v", ignorenulls=True).over(w).alias("_local"))
    if not split:
        return local.select(*cols, F.col("_local").alias(name))
    pick = F.max_by if forward else F.min_by
    # The last value of each bucket is a partial aggregate over the input before the shuffle;
    # repeated rows are identical, so they do not change it.
    groups = a.where(SPLIT).groupBy(*part).agg(pick("_v", F.when(F.col("_v").isNotNull(), F.col(order))).alias("_glast"))
    gw = Window.partitionBy(*by).orderBy(F.col(BUCKET) if forward else F.col(BUCKET).desc())
    carried = groups.select(*part, F.last("_glast", ignorenulls=True).over(gw.rowsBetween(Window.unboundedPreceding, -1)).alias("_cin"))
    out = _join_keys(local, carried, part, "left")
    return out.select(*cols, F.coalesce(F.col("_local"), F.col("_cin")).alias(name))


def running_sums(
    df: DataFrame,
    order: str,
    sums: dict[str, Column],
    by: Sequence[str] = (),
    inclusive: bool = True,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    dedup: bool = False,
) -> DataFrame:
    """Add one running total per entry of ``sums`` (name -> column), in ``order`` per key.

    Totals are sums within each bucket plus the totals of all earlier buckets
    of the key; ``inclusive=False`` leaves the row itself out.
    """
    by = list(by)
    cols = _columns(df)
    part = [*by, BUCKET]
    a, split = _bucketed(df, order, by, rows_per_bucket)
    a = a.select(*cols, BUCKET, SPLIT, *[c.alias(f"_d_{k}") for k, c in sums.items()])
    b = _partitioned(a, order, by, dedup)
    w = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    local = b.select(*cols, BUCKET, *[F.coalesce(F.sum(f"_d_{k}").over(w), F.lit(0)).alias(f"_l_{k}") for k in sums])
    if not split:
        return local.select(*cols, *[F.col(f"_l_{k}").alias(k) for k in sums])
    # Bucket totals are partial aggregates over the input before the shuffle (after
    # dropping repeated rows, which then shuffles only the narrow summed columns).
    src = a.where(SPLIT).select(*part, order, *[f"_d_{k}" for k in sums])
    if dedup:
        src = src.dropDuplicates([*part, order])
    groups = src.groupBy(*part).agg(*[F.sum(f"_d_{k}").alias(f"_g_{k}") for k in sums])
    gw = Window.partitionBy(*by).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = groups.select(*part, *[F.coalesce(F.sum(f"_g_{k}").over(gw), F.lit(0)).alias(f"_o_{k}") for k in sums])
    # At most two rows for each bucket, so this never costs a shuffle of all rows.
    out = _join_keys(local, F.broadcast(offsets), part, "left")
    return out.select(*cols, *[(F.col(f"_l_{k}") + F.coalesce(f"_o_{k}", F.lit(0))).alias(k) for k in sums])


def running_max(
    df: DataFrame, order: str, value: str, name: str, inclusive: bool = True, rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Add ``name``: the largest non-null ``value`` up to each row of the whole log (null before any)."""
    cols = _columns(df)
    a, split = _bucketed(df, order, (), rows_per_bucket)
    w = Window.partitionBy(BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    local = a.select(*cols, BUCKET, F.max(value).over(w).alias("_local"))
    if not split:
        return local.select(*cols, F.col("_local").alias(name))
    earlier = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = a.groupBy(BUCKET).agg(F.max(value).alias("_top")).select(BUCKET, F.max("_top").over(earlier).alias("_before"))
    return local.join(carried, BUCKET).select(*cols, F.greatest("_local", "_before").alias(name))

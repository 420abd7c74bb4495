"""Shards of nearly equal size, in the order of a key.

Keys are sampled in proportion to record size, the sample's quantiles become
splitters, and records are dealt into the ranges between them. A range that
turns out overfull is sampled again and subdivided. Running sizes inside each
range then cut the ordered records into shards that differ by about a record.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.common import settled

RANGE_ROWS = 1_000_000  # records a range should hold at most; a task sorts them and can spill
RANGE_BYTES = 512 << 20  # bytes a range should hold at most
SAMPLES = 20  # sampled keys for each range, about 4 million at 100 TB
OVERFULL = 2.0  # times its share at which a range is subdivided


def range_of(high: Column, low: Column, splitters: np.ndarray) -> Column:
    """Number of the range between ``splitters`` (rows of high and low key part) that a key falls into."""

    def run(highs: pa.Array, lows: pa.Array) -> pa.Array:
        h, lo = highs.to_numpy(zero_copy_only=False), lows.to_numpy(zero_copy_only=False)
        since, until = np.searchsorted(splitters[:, 0], h, "left"), np.searchsorted(splitters[:, 0], h, "right")
        for key in np.unique(h[since < until]):  # keys that are split by their low part
            own = h == key
            a, b = np.searchsorted(splitters[:, 0], key, "left"), np.searchsorted(splitters[:, 0], key, "right")
            until[own] = a + np.searchsorted(splitters[a:b, 1], lo[own], "right")
        return pa.array(until.astype(np.int64))

    return F.arrow_udf(run, "bigint")(high, low)


def quantiles(keys: np.ndarray, weights: np.ndarray, parts: int) -> np.ndarray:
    """Distinct keys that cut the sample into ``parts`` of about equal weight."""
    if not len(keys) or parts < 2:
        return np.empty((0, 2), np.int64)
    order = np.lexsort((keys[:, 1], keys[:, 0]))
    filled = np.cumsum(weights[order])
    at = np.searchsorted(filled, filled[-1] * np.arange(1, parts) / parts)
    return np.unique(keys[order][np.minimum(at, len(keys) - 1)], axis=0)


def find_splitters(keys: DataFrame, parts: int, seed: int = 7) -> np.ndarray:
    """Splitters for about ``parts`` ranges of equal size over ``keys`` (``high``, ``low``, ``size``).

    Only about ``SAMPLES`` keys for each range reach the driver. Overfull
    ranges are subdivided until each holds at most ``OVERFULL`` shares or
    nothing but one key.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    share = total / parts
    splitters, wanted = np.empty((0, 2), np.int64), {0: parts}
    while share and wanted:
        ranged = keys.withColumn("range", range_of(F.col("high"), F.col("low"), splitters))
        weight = F.col("size") * F.lit(SAMPLES / share)
        sample = ranged.where(F.col("range").isin(list(wanted))).where(F.rand(seed) < weight)
        rows = np.array(sample.select("range", "high", "low", F.greatest(weight, F.lit(1.0)).cast("long")).collect(), np.int64).reshape(-1, 4)
        found = [quantiles(own[:, 1:3], own[:, 3], n) for r, n in wanted.items() if len(own := rows[rows[:, 0] == r])]
        more = np.unique(np.concatenate([splitters, *found]), axis=0)
        if len(more) == len(splitters):
            break
        splitters = more
        filled = keys.groupBy(range_of(F.col("high"), F.col("low"), splitters).alias("range")).agg(F.sum("size").alias("size"))
        wanted = {r: int(np.ceil(size / share)) for r, size in filled.where(F.col("size") > OVERFULL * share).collect()}
    return splitters


def assign_shards(records: DataFrame, shards: int, size: str, key: list[str]) -> DataFrame:
    """``records`` with a struct column ``place``: ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    Records are ordered by the hash of the first ``key`` column, then of the
    others, so equal values of the first stay together as far as sizes allow.
    Shards differ in total ``size`` by about one record. Records that agree in
    all of ``key`` share a range and may fill two shards in any order. A column named
    ``place`` is replaced, all others may have any name. An empty table gives an empty one.
    """
    row = F.struct(*[F.col(f"`{c.replace('`', '``')}`") for c in records.columns if c.lower() != "place"])
    keyed = records.select(F.xxhash64(key[0]).alias("high"), F.xxhash64(*key[1:]).alias("low"), F.col(size).alias("size"), row.alias("row"))
    rows, total = keyed.agg(F.count("*"), F.sum("size")).first()
    parts = max(shards, -(-rows // RANGE_ROWS), -(-(total or 0) // RANGE_BYTES))
    splitters = find_splitters(keyed.select("high", "low", "size"), parts)

    before = Window.partitionBy("range").orderBy("high", "low").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = keyed.withColumn("range", range_of(F.col("high"), F.col("low"), splitters))
    placed = settled(ranged.select("row", "size", "range", F.count("*").over(before).alias("nth"), F.sum("size").over(before).alias("filled")))

    # One row for each range, then one for each shard.
    own = placed.groupBy("range").agg(F.max("nth").alias("rows"), F.max("filled").alias("bytes"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = own.select("range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("rows", "bytes")])
    middle = F.col("filled") + F.col("bytes_before") - F.col("size") / 2
    shard = F.least(F.floor(middle * shards / F.lit(max(1, total or 0))), F.lit(shards - 1)).cast("int")
    located = placed.join(offsets, "range").select("row", shard.alias("shard"), (F.col("nth") + F.col("rows_before") - 1).alias("nth"))
    first = located.groupBy("shard").agg(F.min("nth").alias("first"))
    place = F.struct("shard", (F.col("nth") - F.col("first")).alias("slot"))
    return located.join(F.broadcast(first), "shard").select("row.*", place.alias("place"))

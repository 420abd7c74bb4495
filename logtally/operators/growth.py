"""Year-by-year population projection under the growth rule.

Cities with equal populations evolve identically, so the state is one row per
distinct (group, population) with a city count as weight; it shrinks as paths
merge and never grows with the number of cities. Years are computed in blocks
of ``block`` years per Spark job: the yearly step is sequential for a city
but the same for all of them, so each Arrow batch of state rows is advanced
year by year with NumPy (exact integer arithmetic, truncated toward zero)
and emits partial yearly sums and its new state; Spark sums the partial sums
across tasks. Between blocks the step output is checkpointed to the shared
checkpoint folder to keep lineage short.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from logtally.functions.growth import DOWN_PCT, PIVOT, UP_PCT
from logtally.session import ensure_checkpoint_dir

YEAR_BLOCK = 64


def _step_schema(state: DataFrame, keys: Sequence[str]) -> StructType:
    return StructType(
        [
            *[state.schema[k] for k in keys],
            StructField("_kind", StringType()),
            StructField("year", IntegerType()),
            StructField("total_population", LongType()),
            StructField("cur", LongType()),
            StructField("w", LongType()),
        ]
    )


def _advance(keys: Sequence[str], n: int, first_year: int):
    """A ``mapInPandas`` function that moves every state row ``n`` years on.

    Per batch it emits partial totals per (keys, year) and the state rows after
    the last year. Products are exact 64-bit integers and the division
    truncates toward zero, as the rule asks.
    """
    keys = list(keys)
    cols = [*keys, "_kind", "year", "total_population", "cur", "w"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            cur = pdf["cur"].to_numpy(dtype=np.int64)
            w = pdf["w"].to_numpy(dtype=np.int64)
            if keys:
                codes, uniques = pd.MultiIndex.from_frame(pdf[keys]).factorize()
            else:
                codes, uniques = np.zeros(len(pdf), dtype=np.int64), None
            n_groups = int(codes.max()) + 1
            # Integer accumulation keeps the sums exact (no float weights).
            totals = np.zeros((n, n_groups), dtype=np.int64)
            for i in range(n):
                x = cur * np.where(cur > PIVOT, UP_PCT, DOWN_PCT)
                cur = np.sign(x) * (np.abs(x) // 100)
                np.add.at(totals[i], codes, cur * w)
            key_frame = pd.DataFrame(list(uniques), columns=keys) if keys else pd.DataFrame(index=range(1))
            sums = pd.concat(
                [key_frame.assign(_kind="sum", year=first_year + i, total_population=totals[i], cur=None, w=None) for i in range(n)],
                ignore_index=True,
            )
            state = pdf[keys].assign(_kind="state", year=None, total_population=None, cur=cur, w=w)
            yield pd.concat([sums[cols], state[cols]], ignore_index=True)

    return run


def _blocks(state: DataFrame, keys: Sequence[str], n_years: int, block: int) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(first_year, yearly_sums)`` per block; yearly_sums has keys, year, total_population."""
    ensure_checkpoint_dir(state.sparkSession)
    keys = list(keys)
    year = 0
    while year < n_years:
        k = min(block, n_years - year)
        stepped = state.mapInPandas(_advance(keys, k, year + 1), _step_schema(state, keys)).checkpoint(eager=True)
        sums = stepped.where(F.col("_kind") == "sum").groupBy(*keys, "year").agg(F.sum("total_population").alias("total_population"))
        yield year + 1, sums
        state = stepped.where(F.col("_kind") == "state").groupBy(*keys, "cur").agg(F.sum("w").alias("w"))
        year += k


def growth_weights(cities: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Collapse cities (columns ``keys`` and ``population``) to (keys, cur, w)."""
    return (
        cities.where(F.col("population").isNotNull())
        .groupBy(*keys, F.col("population").cast("long").alias("cur"))
        .agg(F.count(F.lit(1)).alias("w"))
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def project_growth(cities: DataFrame, threshold: int = 100_000_000, max_years: int = 1000, block: int = YEAR_BLOCK) -> DataFrame:
    """Yearly totals (year, total_population) up to the first year reaching ``threshold``.

    ``cities`` has one row per city with a ``population`` column. Year 0 is
    the input; if it already reaches the threshold, or there are no cities,
    the result is empty. The total can fall before it rises, so the stop is the
    first crossing, not a search on a monotone curve: after each block Spark
    finds the block's first year at or above the threshold, and only that
    number reaches the driver. Raises if no year up to ``max_years`` does.
    """
    spark = cities.sparkSession
    schema = "year int, total_population bigint"
    state = growth_weights(cities)
    first = state.agg(F.sum(F.col("cur") * F.col("w")).alias("t"), F.count(F.lit(1)).alias("n")).first()
    if first["n"] == 0 or first["t"] >= threshold:
        return spark.createDataFrame([], schema)
    parts: list[DataFrame] = []
    for _, sums in _blocks(state, (), max_years, block):
        parts.append(sums)
        hit = sums.where(F.col("total_population") >= F.lit(threshold)).agg(F.min("year").alias("y")).first()["y"]
        if hit is not None:
            return _union(parts).where(F.col("year") <= F.lit(hit)).select("year", "total_population")
    raise RuntimeError(f"no year up to {max_years} reaches a total of {threshold}")


def project_growth_by(cities: DataFrame, keys: Sequence[str], n_years: int, block: int = YEAR_BLOCK) -> DataFrame:
    """Per group of ``keys``, the yearly total for years 1..n_years (keys, year, total_population)."""
    spark = cities.sparkSession
    if n_years <= 0:
        schema = ", ".join([f"{k} string" for k in keys] + ["year int", "total_population bigint"])
        return spark.createDataFrame([], schema)
    return _union([sums for _, sums in _blocks(growth_weights(cities, keys), keys, n_years, block)])


def doubling_year(cities: DataFrame, keys: Sequence[str], factor: int = 2, max_years: int = 1000, block: int = 2 * YEAR_BLOCK) -> DataFrame:
    """Per group of ``keys``: year-0 total and the first year its total reaches ``factor`` times that.

    Groups run through the blocked projection together. After each block
    Spark keeps each group's first crossing in that block, and the only
    number brought to the driver is how many groups have crossed so far, so
    the iteration can stop early once all have. A group that never gets
    there within ``max_years``, or starts without inhabitants, has a null year.
    """
    state = growth_weights(cities, keys)
    start = state.groupBy(*keys).agg(F.sum(F.col("cur") * F.col("w")).alias("start_population"))
    # Nothing grows from zero or a negative placeholder.
    peopled = start.where("start_population > 0")
    targets = peopled.select(*keys, (F.col("start_population") * F.lit(factor)).alias("_target"))
    n_groups = peopled.count()
    hits: list[DataFrame] = []
    for _, sums in _blocks(state, keys, max_years, block):
        crossed = sums.join(targets, list(keys)).where(F.col("total_population") >= F.col("_target"))
        # At most one row per group: checkpointed so later checks do not recompute earlier blocks.
        hits.append(crossed.groupBy(*keys).agg(F.min_by(F.struct("year", "total_population"), "year").alias("_h")).checkpoint(eager=True))
        if _union(hits).select(*keys).distinct().count() == n_groups:
            break
    first = _union(hits).groupBy(*keys).agg(F.min_by("_h", "_h.year").alias("_h"))
    out = start.join(first, list(keys), "left")
    return out.select(*keys, "start_population", F.col("_h.year").alias("year"), F.col("_h.total_population").alias("total_population"))

"""Streaming ten-round road totals that are corrected when late moves arrive."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from logtally.operators.occupancy import LAST_ROUND, MOVE_KEYS
from logtally.sources import read_table_stream
from logtally.streaming.common import JobPaths, newest_version, run_to_files

TOTALS = "road_id bigint, totals array<bigint>, version bigint"


def signed_moves(moves: DataFrame, every: int, last_round: int) -> DataFrame:
    """(``road_id``, ``period``, ``cars``): cars that each move adds to its road, by report period; 0 for moves that stay on it or come too late to be reported."""
    entry = F.col("from_segment").isNull() & F.col("to_segment").isNotNull()
    leave = F.col("to_segment").isNull() & F.col("from_segment").isNotNull()
    reported = F.col("round") <= (last_round // every) * every
    cars = F.when(entry & reported, F.col("n")).when(leave & reported, -F.col("n")).otherwise(F.lit(0).cast("long"))
    period = F.greatest(F.lit(1).cast("long"), F.ceil(F.col("round") / every).cast("long"))
    return moves.select("road_id", F.least(period, F.lit(last_round // every)).alias("period"), cars.alias("cars"))


def road_totals(periods: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """The function that keeps a road's net entries by period and emits its running totals after each batch."""

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        nets, version = state.get if state.exists else ([0] * periods, 0)
        nets = np.array(nets, np.int64)
        for batch in batches:
            np.add.at(nets, batch["period"].to_numpy() - 1, batch["cars"].to_numpy())
        state.update((nets.tolist(), version + 1))
        yield pd.DataFrame({"road_id": [key[0]], "totals": [np.cumsum(nets).tolist()], "version": [version + 1]})

    return update


def start_occupancy_totals(moves: DataFrame, out_dir: str, every: int = 10, available_now: bool = False) -> StreamingQuery:
    """Start keeping each road's totals over a stream of moves, corrected when late ones arrive.

    Resent lines are dropped by a streaming deduplication on all five values.
    Both that and the net entries of every road are in Spark's state store. A
    road's totals are written anew after each batch that touched it; the highest
    ``version`` counts.
    """
    roads = signed_moves(moves.dropDuplicates(MOVE_KEYS), every, LAST_ROUND).groupBy("road_id")
    totals = roads.applyInPandasWithState(road_totals(LAST_ROUND // every), TOTALS, "nets array<bigint>, version bigint", "append", GroupStateTimeout.NoTimeout)
    return run_to_files(totals, JobPaths(moves.sparkSession, "occupancy_totals", out_dir), available_now)


def current_totals(spark: SparkSession, out_dir: str, every: int = 10) -> DataFrame:
    """The present total of every road and report round."""
    newest = newest_version(spark.read.schema(TOTALS).parquet(JobPaths(spark, "occupancy_totals", out_dir).output), ["road_id"])
    each = newest.select("road_id", F.posexplode("totals").alias("period", "total"))
    return each.select("road_id", ((F.col("period") + 1) * every).cast("long").alias("round"), "total")


def stream_occupancy_totals(
    spark: SparkSession, data_dir: str, every: int = 10, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read the movement log that has landed so far as a stream; return each road's totals."""
    out_dir = out_dir or JobPaths(spark, "occupancy_totals").root
    start_occupancy_totals(read_table_stream(spark, data_dir, "moves", max_files_per_trigger), out_dir, every, available_now=True)
    return current_totals(spark, out_dir, every)

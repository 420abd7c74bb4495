"""Road occupancy from a movement log.

A move of ``n`` cars in a round leaves ``from_segment`` and enters
``to_segment``; a null origin is an entry to the road and a null destination
an exit. Rows repeating all five values are one move (a resent line).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.operators import ordered

MOVE_KEYS = ["road_id", "round", "from_segment", "to_segment", "n"]
LAST_SEGMENT = 255
LAST_ROUND = 1000


def distinct_moves(moves: DataFrame) -> DataFrame:
    return moves.dropDuplicates(MOVE_KEYS)


def segment_occupancy(moves: DataFrame, rows_per_bucket: int = ordered.ROWS_PER_BUCKET) -> DataFrame:
    """Cars on each segment after every round in which a move enters or leaves it.

    Moves become signed deltas per (road, segment, round), summed with a
    partial aggregation, then accumulated over rounds per (road, segment).
    """
    m = distinct_moves(moves).where(F.col("from_segment").isNotNull() | F.col("to_segment").isNotNull())
    deltas = m.select(
        "road_id",
        "round",
        F.explode(
            F.array(
                F.struct(F.col("from_segment").alias("segment"), (-F.col("n")).alias("d")),
                F.struct(F.col("to_segment").alias("segment"), F.col("n").alias("d")),
            )
        ).alias("e"),
    ).select("road_id", "round", "e.segment", "e.d").where(F.col("segment").isNotNull())
    per_round = deltas.groupBy("road_id", "segment", "round").agg(F.sum("d").alias("d"))
    occ = ordered.running_sums(per_round, "round", {"occupancy": F.col("d")}, by=["road_id", "segment"], rows_per_bucket=rows_per_bucket)
    return occ.select("road_id", "segment", "round", F.col("occupancy").cast("long").alias("occupancy"))


def occupancy_totals(moves: DataFrame, every: int = 10, last_round: int = LAST_ROUND) -> DataFrame:
    """Cars on each road at every ``every``-th round up to ``last_round``, after that round's moves.

    Entries and exits are summed per (road, report period) first. A spine of
    report periods per road comes from exploding a sequence per road, so
    quiet periods appear; the running total over a road's periods has at most
    ``last_round / every`` rows per road.
    """
    m = distinct_moves(moves)
    entry = F.col("from_segment").isNull() & F.col("to_segment").isNotNull()
    leave = F.col("to_segment").isNull() & F.col("from_segment").isNotNull()
    signed = F.when(entry, F.col("n")).when(leave, -F.col("n"))
    n_periods = last_round // every
    period = F.greatest(F.lit(1).cast("long"), F.ceil(F.col("round") / F.lit(every)).cast("long"))
    net = (
        m.where(signed.isNotNull() & (F.col("round") <= F.lit(n_periods * every)))
        .groupBy("road_id", period.alias("period"))
        .agg(F.sum(signed).alias("net"))
    )
    spine = m.select("road_id").distinct().select("road_id", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(n_periods).cast("long"))).alias("period"))
    joined = spine.join(net, ["road_id", "period"], "left")
    w = Window.partitionBy("road_id").orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        "road_id", (F.col("period") * every).cast("long").alias("round"), F.coalesce(F.sum("net").over(w), F.lit(0)).cast("long").alias("total")
    )


def travel_times(moves: DataFrame, last_round: int = LAST_ROUND) -> DataFrame:
    """Per segment that cars entered: cars in, rounds spent there by all of them, and the mean per car.

    A car is on a segment after every round from its entry on, up to
    ``last_round``, and no longer from the round it leaves in. So an entry adds
    its remaining rounds and an exit takes them back, in any row order.
    """
    m = distinct_moves(moves).where(F.col("round").between(1, last_round))
    into = F.struct(F.col("to_segment").alias("segment"), F.col("n").alias("cars_in"), F.col("n").alias("change"))
    out = F.struct(F.col("from_segment").alias("segment"), F.lit(0).cast("long").alias("cars_in"), (-F.col("n")).alias("change"))
    ends = m.select("road_id", "round", F.inline(F.array(into, out))).where(F.col("segment").isNotNull())
    rounds = F.col("change") * (F.lit(last_round + 1) - F.col("round"))
    totals = ends.groupBy("road_id", "segment").agg(F.sum("cars_in").alias("cars_in"), F.sum(rounds).alias("car_rounds"))
    return totals.where(F.col("cars_in") > 0).withColumn("mean_rounds", F.col("car_rounds") / F.col("cars_in"))


def peak_occupancy(occupancy: DataFrame) -> DataFrame:
    """Per segment: its largest occupancy and the first round it reached it."""
    best = occupancy.groupBy("road_id", "segment").agg(F.max(F.struct(F.col("occupancy"), (-F.col("round")).alias("neg_round"))).alias("b"))
    return best.select("road_id", "segment", F.col("b.occupancy").alias("peak"), (-F.col("b.neg_round")).alias("first_round"))


def _move_reasons():
    """Validation rules in the order they are tried; a row fails with the first that applies."""
    f, t = F.col("from_segment"), F.col("to_segment")

    def bad_seg(c):
        return c.isNotNull() & ((c < 0) | (c > LAST_SEGMENT))

    return (
        ("both_null", f.isNull() & t.isNull()),
        ("bad_segment", bad_seg(f) | bad_seg(t)),
        ("bad_entry", f.isNull() & (t != 0)),
        ("bad_exit", t.isNull() & (f != LAST_SEGMENT)),
        ("not_adjacent", f.isNotNull() & t.isNotNull() & (t != f + 1)),
        ("bad_count", ~(F.col("n") > 0)),
        ("bad_round", (F.col("round") < 1) | (F.col("round") > LAST_ROUND)),
    )


def validate_moves(moves: DataFrame) -> DataFrame:
    """Distinct movement rows no car could have made, each with the first failing reason."""
    reason = F.lit(None).cast("string")
    for name, test in reversed(_move_reasons()):
        reason = F.when(test, F.lit(name)).otherwise(reason)
    return distinct_moves(moves).select(*MOVE_KEYS, reason.alias("reason")).where(F.col("reason").isNotNull())


def crowded_spells(moves: DataFrame, min_cars: int, last_round: int = LAST_ROUND) -> DataFrame:
    """Unbroken spells of rounds in which a segment holds at least ``min_cars`` cars, with their peak and car rounds.

    After the sums per round, a segment has at most ``last_round`` rows, which bounds the windows.
    """
    m = distinct_moves(moves).where(F.col("round").between(1, last_round))
    into = F.struct(F.col("to_segment").alias("segment"), F.col("n").alias("change"))
    out = F.struct(F.col("from_segment").alias("segment"), (-F.col("n")).alias("change"))
    ends = m.select("road_id", "round", F.inline(F.array(into, out))).where(F.col("segment").isNotNull())
    changes = ends.groupBy("road_id", "segment", "round").agg(F.coalesce(F.sum("change"), F.lit(0)).alias("change"))
    by_round = Window.partitionBy("road_id", "segment").orderBy("round")
    # The cars stay as they are until the round before the next change.
    levels = changes.select(
        "road_id",
        "segment",
        F.col("round").alias("first_round"),
        (F.lead("round", 1, last_round + 1).over(by_round) - 1).alias("last_round"),
        F.sum("change").over(by_round).alias("cars"),
    )
    by_first = Window.partitionBy("road_id", "segment").orderBy("first_round")
    crowded = levels.where(F.col("cars") >= min_cars)
    begins = F.coalesce(F.lag("last_round").over(by_first) + 1 != F.col("first_round"), F.lit(True))
    numbered = crowded.withColumn("begins", begins.cast("int")).withColumn("spell", F.sum("begins").over(by_first))
    return numbered.groupBy("road_id", "segment", "spell").agg(
        F.min("first_round").alias("first_round"),
        F.max("last_round").alias("last_round"),
        F.max("cars").alias("peak"),
        F.sum(F.col("cars") * (F.col("last_round") - F.col("first_round") + 1)).alias("car_rounds"),
    ).drop("spell")


def with_jams(spells: pa.Table) -> pa.Table:
    """Number the jams of one road: spells on neighbouring segments belong together if at most one round lies between their ends."""
    spells = spells.sort_by([("segment", "ascending"), ("first_round", "ascending")])
    segment, first, last = (spells.column(c).to_numpy().astype(np.int64) for c in ("segment", "first_round", "last_round"))
    # Spells of a segment don't overlap, so those that touch a spell of the next segment are neighbours in this order.
    row = segment * (last.max() + 3)
    row_before = (segment - 1) * (last.max() + 3)
    since = np.searchsorted(row + last, row_before + first - 1, "left")
    until = np.searchsorted(row + first, row_before + last + 1, "right")
    jam = list(range(len(segment)))

    def top(i: int) -> int:
        while jam[i] != i:
            jam[i] = i = jam[jam[i]]
        return i

    for i, touching in enumerate(map(range, since.tolist(), until.tolist())):
        for j in touching:
            jam[top(j)] = top(i)
    return spells.append_column("jam", pa.array([top(i) for i in jam], pa.int32()))


def traffic_jams(moves: DataFrame, min_cars: int = 3, last_round: int = LAST_ROUND) -> DataFrame:
    """Connected stretches of road and time in which every segment holds at least ``min_cars`` cars.

    Cells (segment, round) touch if both numbers differ by at most one. Each
    jam has its extent, the smallest segment of its first round, the most cars
    in a cell and the sum of cars over its cells. A road is put together in one
    task from its spells, at most half of ``last_round`` for each segment,
    however many moves it has.
    """
    if min_cars < 1:
        raise ValueError("min_cars must be at least 1, or empty segments would count as crowded")
    spells = crowded_spells(moves, min_cars, last_round)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in spells.schema)
    jams = spells.groupBy("road_id").applyInArrow(with_jams, f"{columns}, jam int").groupBy("road_id", "jam")
    return jams.agg(
        F.min("first_round").alias("first_round"),
        F.min(F.struct("first_round", "segment"))["segment"].alias("start_segment"),
        F.max("last_round").alias("last_round"),
        F.min("segment").alias("min_segment"),
        F.max("segment").alias("max_segment"),
        F.max("peak").alias("peak"),
        F.sum("car_rounds").alias("car_rounds"),
    ).drop("jam")

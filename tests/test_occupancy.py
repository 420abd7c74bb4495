import os
import random

import pytest
from compare import assert_same

from logtally.operators import occupancy as oc
from logtally.plans import occupancy as job
from logtally.sources import read_table

CASES = [
    ("segment_occupancy", job.segment_occupancy, job.SEGMENT_OCCUPANCY_SQL, ["road_id", "segment", "round", "occupancy"]),
    ("occupancy_totals", job.occupancy_totals, job.OCCUPANCY_TOTALS_SQL, ["road_id", "round", "total"]),
    ("peak_segment_occupancy", job.peak_segment_occupancy, job.PEAK_SEGMENT_OCCUPANCY_SQL, ["road_id", "segment", "peak", "first_round"]),
    ("segment_travel_times", job.segment_travel_times, job.SEGMENT_TRAVEL_TIMES_SQL, ["road_id", "segment", "cars_in", "car_rounds", "mean_rounds"]),
    ("traffic_jams", job.traffic_jams, job.TRAFFIC_JAMS_SQL, ["road_id", "first_round", "start_segment", "last_round", "min_segment", "max_segment", "peak", "car_rounds"]),
    ("moves_validation", job.moves_validation, job.MOVES_VALIDATION_SQL, ["road_id", "round", "from_segment", "to_segment", "n", "reason"]),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql,cols", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, sf, name, fn, sql, cols):
    d = os.path.join(data_root, sf)
    assert_same(fn(spark, d), d, sql, columns=cols)


def test_segment_occupancy_in_small_buckets(spark, data_root):
    d = os.path.join(data_root, "odd")
    assert_same(oc.segment_occupancy(read_table(spark, d, "moves"), rows_per_bucket=5), d, job.SEGMENT_OCCUPANCY_SQL)


def test_deterministic_traffic(spark):
    # Made-up log of the deterministic mode: car c enters in round c and moves one segment per round.
    rows = []
    for c in range(1, 1001):
        rows.append((1, c, None, 0, 1))
        for j in range(1, 256):
            if c + j <= 1000:
                rows.append((1, c + j, j - 1, j, 1))
        if c + 256 <= 1000:
            rows.append((1, c + 256, 255, None, 1))
    moves = spark.createDataFrame(rows, "road_id long, round long, from_segment int, to_segment int, n long")
    totals = {r["round"]: r["total"] for r in oc.occupancy_totals(moves).collect()}
    assert len(totals) == 100 and all(t == min(r, 256) for r, t in totals.items())
    assert oc.segment_occupancy(moves).where("occupancy <> 1").count() == 0
    assert oc.validate_moves(moves).count() == 0


def test_jams_of_dense_traffic(spark):
    # Made-up cars that enter and leave segments at random, so that jams touch sideways, at corners and around holes.
    rng = random.Random(4)
    rows, cars = [], {}
    for road in (1, 2, None):
        for segment in range(12):
            level = 0
            for r in range(1, 41):
                change = rng.choice([-2, -1, 0, 0, 1, 2])
                if change:
                    rows.append((road, r, None if change > 0 else segment, segment if change > 0 else None, abs(change)))
                level += change
                cars[road, segment, r] = level
    rows += [*rows[:20], (1, 0, None, 3, 50), (1, 41, None, 3, 50), (1, None, None, 3, 50)]
    moves = spark.createDataFrame(rows, "road_id long, round long, from_segment int, to_segment int, n long")
    left, expected = {cell for cell, n in cars.items() if n >= 2}, []
    while left:
        jam, frontier = set(), [left.pop()]
        while frontier:
            road, s, r = cell = frontier.pop()
            jam.add(cell)
            near = {(road, s + i, r + j) for i in (-1, 0, 1) for j in (-1, 0, 1)} & left
            left -= near
            frontier += near
        first = min(r for _, _, r in jam)
        segments = [s for _, s, _ in jam]
        start = min(s for _, s, r in jam if r == first)
        sizes = [cars[cell] for cell in jam]
        expected.append((road, first, start, max(r for _, _, r in jam), min(segments), max(segments), max(sizes), sum(sizes)))
    found = [tuple(row) for row in oc.traffic_jams(moves, min_cars=2, last_round=40).collect()]
    assert len(expected) > 10
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert oc.traffic_jams(moves.limit(0)).count() == 0

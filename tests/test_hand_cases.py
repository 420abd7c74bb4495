"""Small made-up cases worked out by hand: cities, growth, booking windows and a keyed log."""

import datetime as dt

from pyspark.sql import functions as F

from logtally.operators import bookings as bk
from logtally.operators import changelog as cl
from logtally.operators import growth as gr
from logtally.operators import regions as rg

UTC = dt.timezone.utc


def _cities(spark):
    pop = spark.createDataFrame(
        [(1, "Alba", 2000), (2, "Bora", 1000), (3, "Cora", 1001), (4, "Dora", 50), (5, "Elba", 500)], "id long, city string, population int"
    )
    reg = spark.createDataFrame([("Alba", "North"), ("Bora", "North"), ("Cora", "South"), ("Dora", "South"), ("Fano", "West")], "city string, region string")
    return pop, reg


def test_regions_and_growth(spark):
    pop, reg = _cities(spark)
    matched = rg.with_region(pop, reg)
    assert {r["region"]: r["total_population"] for r in rg.region_totals(matched).collect()} == {"North": 3000, "South": 1051}
    prof = {r["region"]: (r["max_population"], r["n_cities"]) for r in rg.region_profile(matched).collect()}
    assert prof == {"North": (2000, 2), "South": (1001, 2)}
    assert rg.total_population(pop).first()["total_population"] == 4551
    assert {r["id"]: r["next_population"] for r in rg.next_year(pop).collect()} == {1: 2020, 2: 990, 3: 1011, 4: 49, 5: 495}
    two = gr.project_growth(rg.distinct_cities(pop), threshold=4579)
    assert [tuple(r) for r in two.orderBy("year").collect()] == [(1, 4565), (2, 4579)]
    assert gr.project_growth(rg.distinct_cities(pop), threshold=4551).count() == 0


def test_growth_by_blocks_matches_one_block(spark):
    pop, _ = _cities(spark)
    small = gr.project_growth(rg.distinct_cities(pop), threshold=7000, block=3).orderBy("year").collect()
    big = gr.project_growth(rg.distinct_cities(pop), threshold=7000, block=64).orderBy("year").collect()
    assert small == big and small[-1]["total_population"] >= 7000 > small[-2]["total_population"]


def test_booking_windows(spark):
    pop, reg = _cities(spark)
    t0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [(t0 + dt.timedelta(seconds=s), v) for s, v in [(2, 1), (7, 2), (7, 5), (8, 99)]]
    bookings = spark.createDataFrame(rows, "timestamp timestamp, value long")
    counts = bk.booking_counts(bookings, pop, reg).orderBy("window_start").collect()
    assert all(r["region"] == "North" for r in counts)
    starts = [int((r["window_start"].replace(tzinfo=UTC) - t0).total_seconds()) for r in counts]
    assert starts == [-25, -20, -15, -10, -5, 0, 5]
    assert [r["bookings"] for r in counts] == [1, 2, 2, 2, 2, 2, 1]
    assert all((r["window_end"] - r["window_start"]).total_seconds() == 30 for r in counts)


def test_keyed_log(spark):
    rows = [(1, "A", 10, 0, 0), (2, "B", 20, 1, 0), (3, "A", 10, 0, 1), (4, "C", 15, 0, 2), (5, "A", 16, 0, 3), (6, "B", 14, 1, 1)]
    log = spark.createDataFrame(rows, "seq long, key string, value int, partition int, offset long").withColumn("ts", F.current_timestamp())
    means = {r["seq"]: r["mean"] for r in cl.running_mean_of_latest(log, rows_per_bucket=2).collect()}
    assert means == {1: 10.0, 2: 15.0, 3: 15.0, 4: 15.0, 5: 17.0, 6: 15.0}
    assert sorted(r["seq"] for r in cl.mean_changes(log, rows_per_bucket=2).collect()) == [1, 2, 5, 6]
    assert sorted(r["seq"] for r in cl.filter_above(log).collect()) == [2, 5]
    assert {r["key"]: r["value"] for r in cl.latest_by_key(log).collect()} == {"A": 16, "B": 14, "C": 15}
    assert tuple(cl.mean_of_latest(log).first()) == (3, 15.0)
    assert {r["partition"]: r["next_offset"] for r in cl.next_offsets(log).collect()} == {0: 4, 1: 2}


def test_region_without_inhabitants_never_doubles(spark):
    from logtally.operators.growth import doubling_year

    frame = spark.createDataFrame([("a", 0), ("b", -1), ("c", 5000)], "region string, population int")
    years = {r["region"]: r["year"] for r in doubling_year(frame, ["region"]).collect()}
    assert years["a"] is None and years["b"] is None and years["c"] > 0


def test_quiet_region_can_surge(spark):
    import datetime as dt

    from logtally.operators.bookings import booking_surges

    start = dt.datetime(2026, 3, 1)
    rows = [(start, 1)] + [(start + dt.timedelta(hours=60), 2)] * 500
    bookings = spark.createDataFrame(rows, "timestamp timestamp, value long")
    matched = spark.createDataFrame([(1, "north"), (2, "south")], "id long, region string")
    found = booking_surges(bookings, matched).collect()
    assert [(r["region"], r["bookings"], r["trailing_mean"]) for r in found] == [("south", 500, 0.0)]


def test_marks_before_a_final_newline_are_part_of_the_name(spark):
    from pyspark.sql import functions as F

    from logtally.functions.text import extract_name

    frame = spark.createDataFrame([("Hi, my name is Ada!\n",), ("Hi, my name is Ada!",)], "content string")
    assert [r[0] for r in frame.select(extract_name(F.col("content"))).collect()] == ["Ada!\n", "Ada"]

import os
from collections import Counter

import pytest
from compare import assert_same, duck_rows

from logtally.operators.bookings import windows_from_slots
from logtally.plans import regions as job
from logtally.streaming.bookings import run_region_job

CASES = [
    ("cities_with_region", job.cities_with_region, job.CITIES_WITH_REGION_SQL, ["city", "region", "id", "population"]),
    ("region_totals", job.region_totals, job.REGION_TOTALS_SQL, ["region", "total_population"]),
    ("region_profile", job.region_profile, job.REGION_PROFILE_SQL, ["region", "max_population", "n_cities"]),
    ("total_population", job.total_population, job.TOTAL_POPULATION_SQL, ["total_population", "n_cities"]),
    ("growth_step", job.growth_step, job.GROWTH_STEP_SQL, ["id", "population", "next_population"]),
    ("cities_without_region", job.cities_without_region, job.CITIES_WITHOUT_REGION_SQL, ["id", "city", "population"]),
    ("enrich_bookings", job.enrich_bookings, job.ENRICH_BOOKINGS_SQL, ["timestamp", "value", "region", "population"]),
    ("booking_counts", job.booking_counts, job.BOOKING_COUNTS_SQL, ["region", "window_start", "window_end", "bookings"]),
    ("busiest_region_per_window", job.busiest_region_per_window, job.BUSIEST_REGION_PER_WINDOW_SQL, ["window_start", "window_end", "region", "bookings"]),
    ("region_booking_rate", job.region_booking_rate, job.REGION_BOOKING_RATE_SQL, ["region", "bookings", "total_population", "bookings_per_1000"]),
    ("unknown_city_bookings", job.unknown_city_bookings, job.UNKNOWN_CITY_BOOKINGS_SQL, ["value", "reason", "bookings", "first_ts", "last_ts"]),
    ("city_tables_ingest", job.city_tables_ingest, job.CITY_TABLES_INGEST_SQL, ["id", "city", "population"]),
    ("region_report_job", run_region_job, job.REGION_REPORT_JOB_SQL, ["region", "total_population", "max_population", "n_cities"]),
    ("booking_surges", job.booking_surges, job.BOOKING_SURGES_SQL, ["region", "hour_start", "bookings", "trailing_mean"]),
    ("region_match_repairs", job.region_match_repairs, job.REGION_MATCH_REPAIRS_SQL, ["id", "city", "population", "listed_city", "region"]),
    ("booking_forecast", job.booking_forecast, job.BOOKING_FORECAST_SQL, ["region", "hour_start", "bookings", "forecast"]),
    ("region_doubling_year", job.region_doubling_year, job.REGION_DOUBLING_YEAR_SQL, ["region", "start_population", "year", "total_population"]),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql,cols", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, sf, name, fn, sql, cols):
    d = os.path.join(data_root, sf)
    assert_same(fn(spark, d), d, sql, columns=cols)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "sf0.1"])
def test_growth_projection(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    assert_same(job.growth_projection(spark, d), d, job.GROWTH_PROJECTION_SQL, columns=["year", "total_population"])


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_growth_projection_by_region(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    assert_same(job.growth_projection_by_region(spark, d), d, job.GROWTH_PROJECTION_BY_REGION_SQL, columns=["region", "year", "total_population"])


def test_approx_booked_cities_within_5_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    got = {r["region"]: r["approx_cities"] for r in job.approx_booked_cities_per_region(spark, d).collect()}
    want = dict(duck_rows(d, job.APPROX_BOOKED_CITIES_PER_REGION_SQL))
    assert got.keys() == want.keys()
    for region, exact in want.items():
        assert abs(got[region] - exact) <= 0.05 * exact


def test_forecast_beats_repeating_the_day_before(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    rows = job.booking_forecast(spark, d).where("bookings is not null").collect()
    repeated = """, hourly as (
      select region, epoch_us(b.timestamp) // 3600000000 as hour, count(*) as n from bookings b join matched m on b.value = m.id group by all
    ) select region, make_timestamp((hour + 24) * 3600000000), n from hourly"""
    before = {(region, hour): n for region, hour, n in duck_rows(d, job.MATCHED_CTE + repeated)}
    error = sum((r["forecast"] - r["bookings"]) ** 2 for r in rows)
    assert rows and error <= sum((before.get((r["region"], r["hour_start"]), 0) - r["bookings"]) ** 2 for r in rows)


@pytest.mark.parametrize("size_s", [5, 30])
def test_windows_match_brute_force_and_shuffle_only_slots(spark, size_s):
    # Made-up counts: neighbours, lone slots, slots before 1970, a repeated one, one without a time and one without a region.
    slots = [-601, -600, -596, -1, 0, 1, 4, 5, 99, 100, 595, 599, 600, 604, 605, 605, 10**8]
    rows = [(region, slot, n) for region in ("north", "south") for n, slot in enumerate(slots, 1)] + [("north", None, 1), (None, 3, 2)]
    windows = windows_from_slots(spark.createDataFrame(rows, "region string, slot long, n long"), "region", size_s, 5)
    want = Counter()
    for region, slot, n in rows:
        for start in range(slot - size_s // 5 + 1, slot + 1) if slot is not None else ():
            want[region, start] += n
    expected = {(region, 5 * start, 5 * start + size_s, n) for (region, start), n in want.items()}
    got = [tuple(r) for r in windows.selectExpr("region", "unix_seconds(window_start)", "unix_seconds(window_end)", "bookings").collect()]
    assert len(got) == len(expected) and set(got) == expected
    # The plan is printed from the result down, so windows made after the shuffle stand before it.
    assert "Generate explode" in windows._jdf.queryExecution().executedPlan().toString().split("Exchange")[0]

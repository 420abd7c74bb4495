"""Batch jobs over the city file, the region file and the booking log.

Each job takes a session and the folder holding the landed tables and
returns its result DataFrame. The ``*_SQL`` constants state the same results
in plain SQL over views named like the tables; tests run them on DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.operators import bookings as bk
from logtally.operators import growth as gr
from logtally.operators import regions as rg
from logtally.session import scratch_path
from logtally.sources import read_table, write_table

# Cities matched to regions, shared by the SQL statements below.
MATCHED_CTE = """
with cities as (select distinct id, city, population from cities_population),
pairs as (select distinct city, region from cities_regions where city is not null and region is not null),
matched as (select p.city, p.region, c.id, c.population from pairs p join cities c on p.city = c.city)
"""


def _matched(spark: SparkSession, data_dir: str) -> DataFrame:
    return rg.with_region(read_table(spark, data_dir, "cities_population"), read_table(spark, data_dir, "cities_regions"))


def city_tables_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the city file: write valid cities (one per id) and quarantined rows with a reason."""
    out_dir = out_dir or scratch_path(spark, "city_tables")
    valid, quarantine = rg.validate_cities(read_table(spark, data_dir, "cities_population"))
    write_table(valid, f"{out_dir}/cities")
    write_table(quarantine, f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/cities")


CITY_TABLES_INGEST_SQL = """
select distinct id, city, population from cities_population
where city is not null and population is not null and population >= 0
"""


def cities_with_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities matched to regions by exact name (repeated ids once, distinct pairs once)."""
    return _matched(spark, data_dir)


CITIES_WITH_REGION_SQL = MATCHED_CTE + "select city, region, id, population from matched"


def region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total population per region over matched cities."""
    return rg.region_totals(_matched(spark, data_dir))


REGION_TOTALS_SQL = MATCHED_CTE + "select region, sum(population)::bigint as total_population from matched group by region"


def region_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: the largest matched city population and the number of matched cities."""
    return rg.region_profile(_matched(spark, data_dir))


REGION_PROFILE_SQL = MATCHED_CTE + "select region, max(population) as max_population, count(*) as n_cities from matched group by region"


def total_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total population and number of cities over all distinct ids, with or without a region."""
    return rg.total_population(read_table(spark, data_dir, "cities_population"))


TOTAL_POPULATION_SQL = """
select sum(population)::bigint as total_population, count(*) as n_cities
from (select distinct id, population from cities_population) where population is not null
"""


def growth_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One year of the growth rule for every city with a population."""
    return rg.next_year(read_table(spark, data_dir, "cities_population"))


GROWTH_STEP_SQL = """
select id, population,
       case when population > 1000 then (population::bigint * 101) // 100 else (population::bigint * 99) // 100 end as next_population
from (select distinct id, population from cities_population) where population is not null
"""


def growth_projection(spark: SparkSession, data_dir: str, threshold: int = 100_000_000) -> DataFrame:
    """Yearly total population under the growth rule until it reaches ``threshold``."""
    cities = rg.distinct_cities(read_table(spark, data_dir, "cities_population"))
    return gr.project_growth(cities, threshold)


# Recursive form: every city steps once a year; keep years up to the first total at or above the threshold.
GROWTH_PROJECTION_SQL = """
with recursive cities as (
  select population::bigint as p, count(*) as w from (select distinct id, population from cities_population)
  where population is not null group by 1
),
years(year, p, w) as (
  select 0, p, w from cities
  union all
  select year + 1, case when p > 1000 then (p * 101) // 100 else (p * 99) // 100 end, w from years where year < 1000
),
totals as (select year, sum(p * w)::bigint as total from years group by year),
stop as (select min(year) as y from totals where total >= 100000000)
select year::int as year, total as total_population from totals, stop
where year >= 1 and year <= stop.y and (select total from totals where year = 0) < 100000000
"""


def growth_projection_by_region(spark: SparkSession, data_dir: str, threshold: int = 100_000_000) -> DataFrame:
    """Per region, the yearly population for exactly the years growth_projection reports."""
    totals = growth_projection(spark, data_dir, threshold)
    n_years = totals.count()
    return gr.project_growth_by(_matched(spark, data_dir), ["region"], n_years).select("region", "year", "total_population")


# Every matched city steps once a year; regions report the years the all-city projection reports.
GROWTH_PROJECTION_BY_REGION_SQL = (
    "with proj as ("
    + GROWTH_PROJECTION_SQL
    + "), "
    + MATCHED_CTE.strip().removeprefix("with ")
    + """,
grouped as (select region, population::bigint as p, count(*) as w from matched where population is not null group by 1, 2),
paths as (
  with recursive steps(region, year, p, w) as (
    select region, 0, p, w from grouped
    union all
    select region, year + 1, case when p > 1000 then (p * 101) // 100 else (p * 99) // 100 end, w
    from steps where year < (select coalesce(max(year), 0) from proj)
  )
  select * from steps
)
select region, year::int as year, sum(p * w)::bigint as total_population
from paths where year in (select year from proj) group by region, year
"""
)


def region_doubling_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: today's matched population and the first projected year it has doubled (null if never within 1000 years)."""
    return gr.doubling_year(_matched(spark, data_dir), ["region"])


REGION_DOUBLING_YEAR_SQL = (
    MATCHED_CTE
    + """,
grouped as (select region, population::bigint as p, count(*) as w from matched where population is not null group by 1, 2),
paths as (
  with recursive steps(region, year, p, w) as (
    select region, 0, p, w from grouped
    union all
    select region, year + 1, case when p > 1000 then (p * 101) // 100 else (p * 99) // 100 end, w from steps where year < 1000
  )
  select * from steps
),
totals as (select region, year, sum(p * w)::bigint as total from paths group by region, year),
start as (select region, total as start_population from totals where year = 0),
hits as (
  select t.region, min(t.year) as year from totals t join start s on s.region = t.region
  where t.year > 0 and s.start_population > 0 and t.total >= 2 * s.start_population group by t.region
)
select s.region, s.start_population, h.year::int as year, t.total as total_population
from start s left join hits h on h.region = s.region left join totals t on t.region = h.region and t.year = h.year
"""
)


def booking_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a region's bookings exceed three times its mean over the previous 24 hours."""
    return bk.booking_surges(read_table(spark, data_dir, "bookings"), _matched(spark, data_dir))


BOOKING_SURGES_SQL = MATCHED_CTE + """,
per_region as (
  select m.region, epoch_us(b.timestamp) // 3600000000 as hour, count(*) as n
  from bookings b join matched m on b.value = m.id group by 1, 2
),
spans as (select region, (select min(hour) from per_region) lo, max(hour) hi from per_region group by region),
spine as (select region, unnest(range(lo, hi + 1)) as hour from spans),
hourly as (select s.region, s.hour, coalesce(p.n, 0) as bookings from spine s left join per_region p on p.region = s.region and p.hour = s.hour),
scored as (
  select *, avg(bookings) over w as trailing_mean, count(*) over w as k
  from hourly window w as (partition by region order by hour rows between 24 preceding and 1 preceding)
)
select region, make_timestamp(hour * 3600000000) as hour_start, bookings, trailing_mean
from scored where k = 24 and bookings > trailing_mean * 3
"""


def cities_without_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities whose name matches no city of a region row."""
    return rg.cities_without_region(read_table(spark, data_dir, "cities_population"), read_table(spark, data_dir, "cities_regions"))


CITIES_WITHOUT_REGION_SQL = """
select id, city, population from (select distinct id, city, population from cities_population) c
where city is null or city not in (select city from cities_regions where city is not null and region is not null)
"""


# The report that streaming.bookings.run_region_job returns.
REGION_REPORT_JOB_SQL = MATCHED_CTE + """
select region, sum(population)::bigint as total_population, max(population) as max_population, count(*) as n_cities
from matched group by region
"""


def enrich_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each booking with its city's region and population; unknown or region-less cities drop out."""
    return bk.enrich_bookings(read_table(spark, data_dir, "bookings"), _matched(spark, data_dir))


ENRICH_BOOKINGS_SQL = MATCHED_CTE + """
select b.timestamp, b.value, m.region, m.population from bookings b join matched m on b.value = m.id
"""

DAILY_REGION_BOOKINGS_SQL = MATCHED_CTE + """
select m.region, make_date((epoch_us(b.timestamp) // 86400000000)::int) as day, count(*) as bookings
from bookings b join matched m on b.value = m.id where b.timestamp is not null group by all
"""


def booking_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings per region in 30-second windows sliding every 5 seconds."""
    return bk.booking_counts(
        read_table(spark, data_dir, "bookings"),
        read_table(spark, data_dir, "cities_population"),
        read_table(spark, data_dir, "cities_regions"),
    )


# A booking at slot s (5-second steps since the epoch) is in the windows starting at slots s-5 .. s.
BOOKING_COUNTS_SQL = MATCHED_CTE + """,
slots as (select m.region, epoch_us(b.timestamp) // 5000000 as slot from bookings b join matched m on b.value = m.id),
win as (select region, unnest(range(slot - 5, slot + 1)) as start_slot from slots)
select region, make_timestamp(start_slot * 5000000) as window_start, make_timestamp(start_slot * 5000000 + 30000000) as window_end,
       count(*) as bookings
from win group by region, start_slot
"""


def busiest_region_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per booking window, the region or regions with the most bookings."""
    return bk.busiest_regions(booking_counts(spark, data_dir))


BUSIEST_REGION_PER_WINDOW_SQL = (
    "with counts as (" + BOOKING_COUNTS_SQL + """)
select window_start, window_end, region, bookings from counts
where bookings = (select max(bookings) from counts c2 where c2.window_start = counts.window_start)
"""
)


def region_booking_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: bookings, total population and bookings per 1000 inhabitants."""
    return bk.region_booking_rate(read_table(spark, data_dir, "bookings"), _matched(spark, data_dir))


REGION_BOOKING_RATE_SQL = MATCHED_CTE + """,
totals as (select region, sum(population)::bigint as total_population from matched group by region),
per_region as (select m.region, count(*) as bookings from bookings b join matched m on b.value = m.id group by m.region)
select t.region, coalesce(p.bookings, 0) as bookings, t.total_population,
       case when t.total_population > 0 then coalesce(p.bookings, 0) * 1000.0 / t.total_population end as bookings_per_1000
from totals t left join per_region p on t.region = p.region
"""


def approx_booked_cities_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct booked cities per region (HyperLogLog++, about 1% error)."""
    return bk.approx_booked_cities(read_table(spark, data_dir, "bookings"), _matched(spark, data_dir))


# The exact distinct counts that the estimate approximates.
APPROX_BOOKED_CITIES_PER_REGION_SQL = MATCHED_CTE + """
select m.region, count(distinct b.value)::double as approx_cities from bookings b join matched m on b.value = m.id group by m.region
"""


def unknown_city_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings the region join drops, per booked value, with the reason."""
    return bk.unknown_city_bookings(
        read_table(spark, data_dir, "bookings"),
        read_table(spark, data_dir, "cities_population"),
        read_table(spark, data_dir, "cities_regions"),
    )


UNKNOWN_CITY_BOOKINGS_SQL = """
with cities as (select distinct id, city from cities_population),
named as (select distinct city from cities_regions where city is not null and region is not null),
state as (select c.id, n.city is not null as has_region from cities c left join named n on c.city = n.city),
tagged as (
  select b.value, b.timestamp,
         case when b.value is null then 'null_value' when s.id is null then 'unknown_id' when not s.has_region then 'no_region' end as reason
  from bookings b left join state s on b.value = s.id
)
select value, reason, count(*) as bookings, min(timestamp) as first_ts, max(timestamp) as last_ts
from tagged where reason is not null group by value, reason
"""


def region_match_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions proposed for cities that exact matching drops because the region file spells them differently."""
    return rg.match_repairs(read_table(spark, data_dir, "cities_population"), read_table(spark, data_dir, "cities_regions"))


REGION_MATCH_REPAIRS_SQL = r"""
with lost as (
  select id, city, population from (select distinct id, city, population from cities_population)
  where city not in (select city from cities_regions where city is not null and region is not null)
),
pairs as (select distinct city as listed_city, region from cities_regions where city is not null and region is not null),
names as (select city as name from lost union select listed_city from pairs),
plain as (
  select name, nfc_normalize(lower(case when trim(name, ' ') like '%)' then trim(regexp_replace(trim(name, ' '), '\(.*', '', 's'), ' ')
                                        else trim(name, ' ') end)) as plain
  from names
)
select id, city, population, listed_city, region
from lost join plain a on a.name = city join plain b on b.plain = a.plain and b.plain <> '' join pairs on listed_city = b.name
"""


def booking_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected bookings per region and hour for the day after the log, and for its last day as proof of quality."""
    return bk.forecast(read_table(spark, data_dir, "bookings"), _matched(spark, data_dir))


BOOKING_FORECAST_SQL = MATCHED_CTE + """,
hourly as (select region, epoch_us(b.timestamp) // 3600000000 as hour, count(*) as n from bookings b join matched m on b.value = m.id group by all),
days as (select min(hour) // 24 as first_day, max(hour) // 24 as last_day from hourly),
spine as (
  select region, unnest(range(last_day * 24, last_day * 24 + 48)) as hour, first_day, last_day
  from (select distinct region from hourly, days where hour < last_day * 24), days
)
select s.region, make_timestamp(s.hour * 3600000000) as hour_start,
       case when s.hour // 24 = last_day then coalesce((select n from hourly h where h.region = s.region and h.hour = s.hour), 0) end as bookings,
       coalesce((select sum(n) from hourly h where h.region = s.region and h.hour in (
         s.hour - 24, s.hour - 48, s.hour - 72, s.hour - 96, s.hour - 120, s.hour - 144, s.hour - 168)), 0)::double
         / least(7, s.hour // 24 - first_day) as forecast
from spine s
"""

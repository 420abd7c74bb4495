"""Batch jobs over the road movement log.

Each job takes a session and the folder holding the landed tables. The
``*_SQL`` constants state the same results in plain SQL over views named
like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.operators import occupancy as oc
from logtally.sources import read_table

MOVES_CTE = "with mv as (select distinct road_id, round, from_segment, to_segment, n from moves)\n"


def _moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "moves")


def segment_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars on each segment after every round that touches it."""
    return oc.segment_occupancy(_moves(spark, data_dir))


SEGMENT_OCCUPANCY_SQL = MOVES_CTE + """, deltas as (
  select road_id, round, from_segment as segment, -n as d from mv where from_segment is not null
  union all
  select road_id, round, to_segment, n from mv where to_segment is not null
),
per_round as (select road_id, segment, round, sum(d) as d from deltas group by all)
select road_id, segment, round, sum(d) over (partition by road_id, segment order by round)::bigint as occupancy from per_round
"""


def occupancy_totals(spark: SparkSession, data_dir: str, every: int = 10) -> DataFrame:
    """Cars on each road every ``every`` rounds up to round 1000, quiet periods included."""
    return oc.occupancy_totals(_moves(spark, data_dir), every)


OCCUPANCY_TOTALS_SQL = MOVES_CTE + """, roads as (select distinct road_id from mv),
reports as (select road_id, unnest(range(10, 1001, 10)) as round from roads)
select r.road_id, r.round,
  coalesce((select sum(case when m.from_segment is null and m.to_segment is not null then m.n
                            when m.to_segment is null and m.from_segment is not null then -m.n else 0 end)
            from mv m where m.road_id = r.road_id and m.round <= r.round), 0)::bigint as total
from reports r
"""


def peak_segment_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment: the most cars it ever held and the first round it held them."""
    return oc.peak_occupancy(oc.segment_occupancy(_moves(spark, data_dir)))


PEAK_SEGMENT_OCCUPANCY_SQL = (
    "with occ as ("
    + SEGMENT_OCCUPANCY_SQL
    + """)
select road_id, segment, max(occupancy) as peak, arg_min(round, struct_pack(o := -occupancy, r := round)) as first_round
from occ group by road_id, segment
"""
)


def moves_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct movement rows no car could have made, with the first failing reason."""
    return oc.validate_moves(_moves(spark, data_dir))


MOVES_VALIDATION_SQL = MOVES_CTE + """
select * from (
  select road_id, round, from_segment, to_segment, n,
    case
      when from_segment is null and to_segment is null then 'both_null'
      when (from_segment is not null and (from_segment < 0 or from_segment > 255))
        or (to_segment is not null and (to_segment < 0 or to_segment > 255)) then 'bad_segment'
      when from_segment is null and to_segment <> 0 then 'bad_entry'
      when to_segment is null and from_segment <> 255 then 'bad_exit'
      when from_segment is not null and to_segment is not null and to_segment <> from_segment + 1 then 'not_adjacent'
      when not (n > 0) then 'bad_count'
      when round < 1 or round > 1000 then 'bad_round'
    end as reason
  from mv
) where reason is not null
"""


def segment_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average number of rounds that cars spend on each segment, to find where a road is slow."""
    return oc.travel_times(_moves(spark, data_dir))


# Cars on the segment after each of the 1000 rounds, added up.
SEGMENT_TRAVEL_TIMES_SQL = MOVES_CTE + """, ends as (
  select road_id, to_segment as segment, round, n as cars_in, n as d from mv where to_segment is not null and round between 1 and 1000
  union all
  select road_id, from_segment, round, 0, -n from mv where from_segment is not null and round between 1 and 1000
),
entered as (select road_id, segment, sum(cars_in)::bigint as cars_in from ends group by all having sum(cars_in) > 0),
per_round as (select road_id, segment, round, sum(d) as d from ends group by all),
after_round as (
  select road_id, segment, sum(coalesce(p.d, 0)) over (partition by road_id, segment order by round) as cars
  from (select road_id, segment, unnest(range(1, 1001)) as round from entered) left join per_round p using (road_id, segment, round)
),
spent as (select road_id, segment, sum(cars)::bigint as car_rounds from after_round group by all)
select road_id, segment, cars_in, car_rounds, car_rounds / cars_in as mean_rounds from entered join spent using (road_id, segment)
"""


def traffic_jams(spark: SparkSession, data_dir: str, min_cars: int = 3) -> DataFrame:
    """Traffic jams with their extent, peak and size, to find where and when roads clog."""
    return oc.traffic_jams(_moves(spark, data_dir), min_cars)


# Every crowded cell follows its neighbours to the first cell of its jam.
TRAFFIC_JAMS_SQL = """with recursive mv as (select distinct road_id, round, from_segment, to_segment, n from moves where round between 1 and 1000),
ends as (
  select road_id, to_segment as segment, round, n as d from mv where to_segment is not null
  union all
  select road_id, from_segment, round, -n from mv where from_segment is not null
),
per_round as (select road_id, segment, round, sum(d) as d from ends group by all),
spine as (select road_id, segment, unnest(range(1, 1001)) as round from (select distinct road_id, segment from ends)),
cars as (
  select road_id, segment, round, sum(coalesce(d, 0)) over (partition by road_id, segment order by round) as cars
  from spine left join per_round using (road_id, segment, round)
),
cells as (select *, row_number() over (order by road_id, round, segment) as cell from cars where cars >= 3),
touching as (
  select a.cell, b.cell as other from cells a join cells b
  on a.road_id is not distinct from b.road_id and abs(a.segment - b.segment) <= 1 and abs(a.round - b.round) <= 1
),
reached as (
  select cell, cell as other from cells
  union
  select r.cell, t.other from reached r join touching t on r.other = t.cell
),
jams as (select cell, min(other) as jam from reached group by cell)
select any_value(road_id) as road_id, min(round)::bigint as first_round, arg_min(segment, cell)::int as start_segment, max(round)::bigint as last_round,
  min(segment)::int as min_segment, max(segment)::int as max_segment, max(cars)::bigint as peak, sum(cars)::bigint as car_rounds
from cells join jams using (cell) group by jam
"""

"""Batch jobs over the sensor reading log.

Each job takes a session and the folder holding the landed tables. The
``*_SQL`` constants state the same results in plain SQL over views named
like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators import sensors as sn
from logtally.sources import read_table


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def rolling_mean(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Mean of the last ``n`` readings of all senders after each reading (zeros hold a slot)."""
    return sn.rolling_mean(_readings(spark, data_dir), n)


READINGS_CTE = "with recs as (select distinct seq, sender, reading from readings)\n"

ROLLING_MEAN_SQL = READINGS_CTE + """
select seq, sender, reading,
       avg(nullif(reading, 0)) over (order by seq rows between 9 preceding and current row)::double as mean
from recs
"""


def rolling_mean_per_sender(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Mean of each sender's own last ``n`` readings after each of its readings."""
    return sn.rolling_mean(_readings(spark, data_dir), n, by=["sender"]).select("seq", "sender", "mean")


ROLLING_MEAN_PER_SENDER_SQL = READINGS_CTE + """
select seq, sender,
       avg(nullif(reading, 0)) over (partition by sender order by seq rows between 9 preceding and current row)::double as mean
from recs
"""


def threshold_alerts(spark: SparkSession, data_dir: str, n: int = 10, threshold: float = 19) -> DataFrame:
    """Every reading after which the rolling mean is strictly above ``threshold``."""
    return sn.threshold_alerts(_readings(spark, data_dir), n, threshold)


THRESHOLD_ALERTS_SQL = "select seq, sender, mean from (" + ROLLING_MEAN_SQL + ") where mean > 19"


def first_seen_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct senders with their first seq and number of readings."""
    return sn.first_seen(_readings(spark, data_dir), "sender")


FIRST_SEEN_SENDERS_SQL = "select sender, min(seq) as first_seq, count(distinct seq) as n_readings from readings group by sender"


def admitted_senders(spark: SparkSession, data_dir: str, cap: int = 10) -> DataFrame:
    """The ``cap`` senders seen first, ranked, who receive alerts."""
    registry = sn.first_seen(_readings(spark, data_dir), "sender")
    return sn.admit_first(registry, "sender", cap)


ADMITTED_SENDERS_SQL = """
select sender, first_seq, rank::int as rank from (
  select sender, first_seq, row_number() over (order by first_seq) as rank
  from (select sender, min(seq) as first_seq from readings group by sender)
) where rank <= 10
"""


def alert_fan_out(spark: SparkSession, data_dir: str, n: int = 10, threshold: float = 19, cap: int = 10) -> DataFrame:
    """Each alert delivered to every admitted sender known at that point."""
    readings = _readings(spark, data_dir)
    alerts = sn.threshold_alerts(readings, n, threshold)
    return sn.fan_out_alerts(alerts, sn.admit_first(sn.first_seen(readings, "sender"), "sender", cap))


ALERT_FAN_OUT_SQL = (
    "with alerts as (" + THRESHOLD_ALERTS_SQL + "), admitted as (" + ADMITTED_SENDERS_SQL + """)
select a.seq, d.sender as recipient, a.mean from alerts a join admitted d on d.first_seq <= a.seq
"""
)


def alerts_per_recipient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recipient: number of alerts and the first and last alert seq."""
    return sn.alerts_per_recipient(alert_fan_out(spark, data_dir))


ALERTS_PER_RECIPIENT_SQL = (
    "select recipient, count(*) as alerts, min(seq) as first_seq, max(seq) as last_seq from ("
    + ALERT_FAN_OUT_SQL
    + ") group by recipient"
)


def approx_distinct_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct senders (a HyperLogLog sketch of 65,536 registers, about 0.5% error)."""
    return _readings(spark, data_dir).agg(F.hll_sketch_estimate(F.hll_sketch_agg("sender", 16)).cast("double").alias("approx_senders"))


# The exact count that the estimate approximates.
APPROX_DISTINCT_SENDERS_SQL = "select count(distinct sender)::double as approx_senders from readings"


def alert_episodes(spark: SparkSession, data_dir: str, n: int = 10, threshold: float = 19) -> DataFrame:
    """Runs of consecutive alerting readings: first and last seq, length and peak mean."""
    return sn.alert_episodes(_readings(spark, data_dir), n, threshold)


ALERT_EPISODES_SQL = (
    "with means as ("
    + ROLLING_MEAN_SQL
    + """),
flagged as (select seq, mean, coalesce(mean > 19, false) as alerting from means),
numbered as (select *, sum(case when alerting then 0 else 1 end) over (order by seq) as episode from flagged)
select min(seq) as first_seq, max(seq) as last_seq, count(*) as readings, max(mean) as peak_mean
from numbered where alerting group by episode
"""
)

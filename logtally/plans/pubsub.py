"""Batch jobs over the subscription, publication and gate-switch logs, and the log ingest report.

Each job takes a session and the folder holding the landed tables. The
``*_SQL`` constants state the same results in plain SQL over views named
like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators import pubsub as ps
from logtally.session import scratch_path
from logtally.sources import read_table, write_table
from logtally.sources.schemas import SEQUENCED_LOGS


def _released(spark: SparkSession, data_dir: str) -> DataFrame:
    return ps.release_times(read_table(spark, data_dir, "publications"), read_table(spark, data_dir, "controls"))


def _subs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscriptions")


def subscription_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subscription with its worker: 2 for an even key, 1 for an odd one."""
    return ps.assign_worker(_subs(spark, data_dir)).select("seq", "topic", "subscriber", "key", "worker")


SUBSCRIPTION_SHARDS_SQL = """
select seq, topic, subscriber, key, (case when key % 2 = 0 then 2 else 1 end)::int as worker from subscriptions
"""


def subscribers_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, its subscribers in subscription order, repeats kept."""
    return ps.subscribers_by_topic(_subs(spark, data_dir))


SUBSCRIBERS_BY_TOPIC_SQL = "select topic, list(subscriber order by seq) as subscribers from subscriptions group by topic"


def gate_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each publication takes effect under the hold-and-release gate (null while still held)."""
    return _released(spark, data_dir).select("seq", "topic", "release_seq")


# The gate at s is the last switch before s (off if none); a held publication waits for the next switch-off.
RELEASE_CTE = """
with pubs as (select distinct seq, topic, value from publications),
gated as (
  select p.*, (select c.is_on from controls c where c.seq < p.seq order by c.seq desc limit 1) as gate,
         (select min(c.seq) from controls c where c.seq > p.seq and not c.is_on) as next_off
  from pubs p
),
released as (select seq, topic, value, case when coalesce(gate, false) then next_off else seq end as release_seq from gated)
"""

GATE_RELEASE_SQL = RELEASE_CTE + "select seq, topic, release_seq from released"


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per released publication and subscription to its topic made before the release."""
    return ps.deliveries(_released(spark, data_dir), _subs(spark, data_dir))


DELIVERIES_SQL = RELEASE_CTE + """
select r.seq as pub_seq, s.seq as sub_seq, r.topic, s.subscriber, r.value
from released r join subscriptions s on s.topic = r.topic and s.seq < r.release_seq
"""


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Released publications that nobody had subscribed to by their release."""
    return ps.dead_letters(_released(spark, data_dir), _subs(spark, data_dir))


DEAD_LETTERS_SQL = RELEASE_CTE + """
select seq, topic, release_seq from released r
where release_seq is not null
  and not exists (select 1 from subscriptions s where s.topic = r.topic and s.seq < r.release_seq)
"""


def dead_letters_per_worker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per worker, the released publications it had no subscriber for."""
    return ps.dead_letters_per_worker(_released(spark, data_dir), _subs(spark, data_dir))


DEAD_LETTERS_PER_WORKER_SQL = RELEASE_CTE + """, workers as (select unnest([1, 2]) as worker)
select r.seq, w.worker::int as worker, r.topic from released r, workers w
where r.release_seq is not null
  and not exists (
    select 1 from subscriptions s
    where s.topic = r.topic and s.seq < r.release_seq and (case when s.key % 2 = 0 then 2 else 1 end) = w.worker
  )
"""


def held_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publications still held because no switch-off followed them."""
    return ps.held(_released(spark, data_dir))


HELD_PUBLICATIONS_SQL = RELEASE_CTE + "select seq, topic, value from released where release_seq is null"


def deliveries_per_subscriber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscriber: number of deliveries and of distinct topics delivered."""
    return ps.deliveries_per_subscriber(_released(spark, data_dir), _subs(spark, data_dir))


DELIVERIES_PER_SUBSCRIBER_SQL = (
    "select subscriber, count(*) as deliveries, count(distinct topic) as topics from ("
    + DELIVERIES_SQL
    + ") group by subscriber"
)


def message_log_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each sequenced log with one row per seq and report rows, records and seq range per log."""
    out_dir = out_dir or scratch_path(spark, "message_logs")
    reports = []
    for name in SEQUENCED_LOGS:
        log = read_table(spark, data_dir, name)
        write_table(log.dropDuplicates(["seq"]), f"{out_dir}/{name}")
        reports.append(
            log.agg(
                F.lit(name).alias("log"),
                F.count(F.lit(1)).alias("rows_read"),
                F.count_distinct("seq").alias("records"),
                F.min("seq").alias("min_seq"),
                F.max("seq").alias("max_seq"),
            )
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


MESSAGE_LOG_INGEST_SQL = "\nunion all\n".join(
    f"select '{t}' as log, count(*) as rows_read, count(distinct seq) as records, min(seq) as min_seq, max(seq) as max_seq from {t}"
    for t in SEQUENCED_LOGS
)

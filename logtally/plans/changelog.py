"""Batch jobs over the keyed log.

Each job takes a session and the folder holding the landed tables. The
``*_SQL`` constants state the same results in plain SQL over views named
like the tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators import changelog as cl
from logtally.session import scratch_path
from logtally.sources import read_table, write_table
from logtally.sources.keyed import write_keyed_log
from logtally.streaming.common import committed

RECORDS_CTE = """
with recs as (select distinct seq, key, value, partition, "offset", ts from keyed_log),
valid as (select * from recs where key is not null and value is not null)
"""


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "keyed_log")


def keyed_log_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean log (one row per valid record) and the quarantine; return the clean log."""
    out_dir = out_dir or scratch_path(spark, "keyed_log")
    clean, quarantine = cl.split_valid(_log(spark, data_dir))
    write_table(clean, f"{out_dir}/clean")
    write_table(quarantine, f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/clean").select(*cl.LOG_COLUMNS)


KEYED_LOG_INGEST_SQL = RECORDS_CTE + "select seq, key, value, partition, \"offset\", ts from valid"


def keyed_log_publish(spark: SparkSession, data_dir: str, out_dir: str | None = None, n_partitions: int = 2) -> DataFrame:
    """Publish valid records to a keyed output of ``n_partitions`` partitions; return what was written.

    An ``out_dir`` takes one publication: a second run, or one after a failure,
    finds the committed one and publishes nothing again.
    """
    out_dir = out_dir or scratch_path(spark, "keyed_output")
    clean = cl.valid_records(cl.records(_log(spark, data_dir))).select("seq", "key", "value")
    if not committed(spark, out_dir):
        write_keyed_log(clean, f"{out_dir}/attempt={uuid.uuid4().hex}", n_partitions)
    return spark.read.parquet(*committed(spark, out_dir)).select("seq", "key", "value", F.col("out_partition").cast("int"))


def filter_above(spark: SparkSession, data_dir: str, threshold: int = 15) -> DataFrame:
    """Keyed-log records (one per seq) whose value is strictly above ``threshold``, fields unchanged."""
    return cl.filter_above(_log(spark, data_dir), threshold)


FILTER_ABOVE_SQL = """
select distinct seq, key, value, partition, "offset" from keyed_log where value > 15
"""


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest value and seq of every non-null key, by arrival order."""
    return cl.latest_by_key(_log(spark, data_dir))


LATEST_BY_KEY_SQL = RECORDS_CTE + "select key, arg_max(value, seq) as value, max(seq) as seq from valid group by key"


def mean_of_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of keys and the mean of their latest values."""
    return cl.mean_of_latest(_log(spark, data_dir))


MEAN_OF_LATEST_SQL = (
    RECORDS_CTE
    + """, latest as (select key, arg_max(value, seq) as value from valid group by key)
select count(*) as n_keys, avg(value)::double as mean from latest
"""
)


def next_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume position per partition: the largest offset seen plus one, every row counted."""
    return cl.next_offsets(_log(spark, data_dir))


NEXT_OFFSETS_SQL = 'select partition, max("offset") + 1 as next_offset from keyed_log group by partition'


def running_mean_of_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every valid record in seq order: keys seen so far and the mean of their latest values."""
    return cl.running_mean_of_latest(_log(spark, data_dir)).select("seq", "n_keys", "mean")


# Plain single-window form: every record moves the sum by (value - previous value of its key).
RUNNING_MEAN_CTE = (
    RECORDS_CTE
    + """, steps as (
  select seq, value - coalesce(lag(value) over (partition by key order by seq), 0) as ds,
         case when lag(seq) over (partition by key order by seq) is null then 1 else 0 end as dn
  from valid
),
running as (
  select seq, ds, dn, sum(ds) over (order by seq) as s, sum(dn) over (order by seq) as n from steps
)
"""
)

RUNNING_MEAN_OF_LATEST_SQL = RUNNING_MEAN_CTE + "select seq, n::bigint as n_keys, s / n as mean from running"


def mean_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records after which the mean of latest values differs exactly from the mean before (initially 0)."""
    return cl.mean_changes(_log(spark, data_dir))


MEAN_CHANGES_SQL = (
    RUNNING_MEAN_CTE
    + """
select seq, s / n as mean from running
where case when n - dn = 0 then s <> 0 else s::hugeint * (n - dn) <> (s - ds)::hugeint * n end
"""
)


def latest_value_merge(spark: SparkSession, data_dir: str, n_batches: int = 3, out_dir: str | None = None) -> DataFrame:
    """Merge the keyed log into a latest-value table batch by batch; return the final table.

    The log is split into ``n_batches`` by a hash of seq, so batches interleave
    in arrival order. Each merged version is written under ``out_dir`` and read
    back, which keeps the lineage one batch long.
    """
    out_dir = out_dir or scratch_path(spark, "latest_table")
    log = _log(spark, data_dir)
    table = None
    for i in range(n_batches):
        batch = log.where(F.pmod(F.hash("seq"), F.lit(n_batches)) == i)
        write_table(cl.merge_latest(table, batch), f"{out_dir}/v{i}")
        table = spark.read.parquet(f"{out_dir}/v{i}")
    return table


LATEST_VALUE_MERGE_SQL = LATEST_BY_KEY_SQL


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct non-null keys (a HyperLogLog sketch of 65,536 registers, about 0.5% error)."""
    return _log(spark, data_dir).agg(F.hll_sketch_estimate(F.hll_sketch_agg("key", 16)).cast("double").alias("approx_keys"))


# The exact count that the estimate approximates.
APPROX_DISTINCT_KEYS_SQL = "select count(distinct key)::double as approx_keys from keyed_log"


def keyed_log_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five data-quality counts: repeated rows, null keys, null values, offset clashes and split keys."""
    return cl.keyed_log_checks(_log(spark, data_dir))


KEYED_LOG_CHECKS_SQL = """
with recs as (select distinct seq, key, value, partition, "offset" from keyed_log)
select 'repeated_rows' as "check", (select count(*) from keyed_log) - (select count(*) from recs) as n
union all select 'null_key', count(*) from recs where key is null
union all select 'null_value', count(*) from recs where value is null
union all select 'offset_clash', count(*) from (select partition, "offset" from recs group by 1, 2 having count(*) > 1)
union all select 'split_key', count(*) from (select key from recs where key is not null group by key having count(distinct partition) > 1)
"""


def key_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each key, the periods in which its value stayed the same, for look-ups at any past moment."""
    return cl.value_history(_log(spark, data_dir))


KEY_VALUE_HISTORY_SQL = RECORDS_CTE + """, marked as (
  select *, value is distinct from lag(value) over (partition by key order by seq) as starts from valid
),
numbered as (select *, sum(starts::int) over (partition by key order by seq) as period from marked),
periods as (select key, period, min(value) as value, min(seq) as from_seq, count(*) as records from numbered group by key, period)
select key, value, from_seq, lead(from_seq) over (partition by key order by period) as to_seq, records from periods
"""


def watermark_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long a stream over the keyed log must wait for late records to keep 90, 99, 99.9 and 100 % of them."""
    return cl.watermark_delays(_log(spark, data_dir))


WATERMARK_DELAYS_SQL = RECORDS_CTE + """, late as (
  select greatest(0, coalesce(epoch_us(max(ts) over (order by seq rows between unbounded preceding and 1 preceding)) - epoch_us(ts), 0)) as us
  from recs
),
delays as (
  select k.kept_permille, (select min(s) from (select distinct (us + 999999) // 1000000 as s from late)
    where (select count(*) from late where us <= s * 1000000) * 1000 >= k.kept_permille * (select count(*) from late)) as delay_seconds
  from (select unnest([900, 990, 999, 1000]) as kept_permille) k
)
select kept_permille, delay_seconds, (select count(*) from late where us > delay_seconds * 1000000) as late_records
from delays where delay_seconds is not null
"""

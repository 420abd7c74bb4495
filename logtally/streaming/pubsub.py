"""Streaming publish/subscribe broker with a hold-and-release gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from logtally.operators import pubsub as ps
from logtally.plans.pubsub import RELEASE_CTE
from logtally.session import scratch_path
from logtally.sources import read_table_stream
from logtally.streaming.common import LATEST, AppendLog, InOrder, JobPaths, VersionedState, read_output, run_batches, write_batch

SUBS_SCHEMA = StructType(
    [StructField("seq", LongType()), StructField("key", IntegerType()), StructField("topic", StringType()), StructField("subscriber", StringType())]
)
HELD_SCHEMA = StructType([StructField("seq", LongType()), StructField("topic", StringType()), StructField("value", StringType())])
GATE_SCHEMA = StructType([StructField("seq", LongType()), StructField("is_on", BooleanType())])
OUT_SCHEMA = StructType(
    [
        StructField("pub_seq", LongType()),
        StructField("sub_seq", LongType()),
        StructField("topic", StringType()),
        StructField("subscriber", StringType()),
        StructField("value", StringType()),
    ]
)

MESSAGE_SCHEMA = StructType([StructField("kind", StringType()), *SUBS_SCHEMA.fields, StructField("value", StringType()), StructField("is_on", BooleanType())])


def merged_messages(subs: DataFrame, pubs: DataFrame, controls: DataFrame) -> DataFrame:
    """The three logs as one stream of tagged rows (kind, seq, key, topic, subscriber, value, is_on)."""
    none_s, none_i, none_b = F.lit(None).cast("string"), F.lit(None).cast("int"), F.lit(None).cast("boolean")
    s = subs.select(F.lit("sub").alias("kind"), "seq", "key", "topic", "subscriber", none_s.alias("value"), none_b.alias("is_on"))
    p = pubs.select(F.lit("pub").alias("kind"), "seq", none_i.alias("key"), "topic", none_s.alias("subscriber"), "value", none_b.alias("is_on"))
    c = controls.select(F.lit("ctl").alias("kind"), "seq", none_i.alias("key"), none_s.alias("topic"), none_s.alias("subscriber"), none_s.alias("value"), "is_on")
    return s.unionByName(p).unionByName(c)


def release_batch(rows: DataFrame, held: DataFrame, gate: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(publications with their release, last gate switch) for one batch of new messages.

    The stored gate state enters as a switch placed before everything, and
    publications held from earlier batches (made while the gate was on) are
    released at this batch's first switch-off, if any.
    """
    pubs_b = rows.where(F.col("kind") == "pub").select(*HELD_SCHEMA.fieldNames())
    ctl_b = rows.where(F.col("kind") == "ctl").select("seq", "is_on")
    start = gate.select(F.lit(-(2**62)).cast("long").alias("seq"), "is_on")
    released = ps.release_times(held.unionByName(pubs_b), start.unionByName(ctl_b))
    return released, gate.unionByName(ctl_b).orderBy(F.col("seq").desc()).limit(1)


def broker_batch(rows: DataFrame, subs_before: DataFrame, held: DataFrame, gate: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(output rows, still-held publications, last gate switch) for one batch of new messages."""
    released, last_switch = release_batch(rows, held, gate)
    subs_all = subs_before.unionByName(rows.where(F.col("kind") == "sub").select(*SUBS_SCHEMA.fieldNames()))
    delivered = ps.deliveries(released, subs_all)
    first = subs_all.groupBy("topic").agg(F.min("seq").alias("_first"))
    out_now = released.where(F.col("release_seq").isNotNull()).join(first, "topic", "left")
    dead = out_now.where(F.col("_first").isNull() | (F.col("_first") >= F.col("release_seq"))).select(
        F.col("seq").alias("pub_seq"), F.lit(None).cast("long").alias("sub_seq"), "topic", F.lit(None).cast("string").alias("subscriber"), "value"
    )
    return delivered.unionByName(dead), ps.held(released), last_switch


class Broker:
    """The state of a broker below ``root``: subscriptions, held publications, the last gate switch and messages that wait for a slower log."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.paths = JobPaths(spark, "deliveries", out_dir)
        self.subscriptions = AppendLog(spark, f"{self.paths.state}/subscriptions", SUBS_SCHEMA)
        self.held = VersionedState(spark, f"{self.paths.state}/held", HELD_SCHEMA)
        self.gate = VersionedState(spark, f"{self.paths.state}/gate", GATE_SCHEMA)
        self.merge = InOrder(spark, f"{self.paths.state}/order", MESSAGE_SCHEMA, ["sub", "pub", "ctl"])

    def deliver(self, rows: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame, DataFrame]:
        return broker_batch(rows, self.subscriptions.before(batch_id), self.held.before(batch_id), self.gate.before(batch_id))

    def process(self, batch: DataFrame | None, batch_id: int) -> None:
        fresh = self.merge.release(batch, batch_id, self.paths.root)
        out, held, gate = self.deliver(fresh, batch_id)
        write_batch(out, self.paths.output, batch_id)
        self.subscriptions.append(batch_id, fresh.where(F.col("kind") == "sub"))
        self.held.write(batch_id, held)
        self.gate.write(batch_id, gate)


def start_deliveries(subs: DataFrame, pubs: DataFrame, controls: DataFrame, out_dir: str, available_now: bool = False, input_ended: bool = False) -> StreamingQuery:
    """Start delivering publications to subscribers in order of seq, from three streams that may arrive at different speeds.

    A message waits until all three logs have passed its seq. What still waits
    when the present input is read is only written once the input is declared
    to have ended; until then it waits for the next run. Output holds every
    delivery and, for each publication released with no subscriber, one
    dead-letter row with null sub_seq and subscriber; each is written once.
    """
    broker = Broker(subs.sparkSession, out_dir)
    stream = merged_messages(subs, pubs, controls)
    query = run_batches(stream, lambda batch, batch_id: broker.process(batch, 2 * batch_id), broker.paths.checkpoint, available_now)
    if available_now and input_ended and (flush := broker.merge.flush_id()) is not None:
        broker.process(None, flush)
    return query


def deliveries_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    """All rows written, and those that would follow if no log had anything more to say."""
    broker = Broker(spark, out_dir)
    written = read_output(spark, broker.paths.output, OUT_SCHEMA).select(*OUT_SCHEMA.fieldNames())
    ahead = broker.merge.ahead()
    return written if ahead.isEmpty() else written.unionByName(broker.deliver(ahead, LATEST)[0])


def stream_deliveries(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, input_ended: bool = False) -> DataFrame:
    """Read the subscriptions, publications and gate switches that have landed so far as streams; return deliveries and dead letters."""
    out_dir = out_dir or scratch_path(spark, "deliveries")
    logs = [read_table_stream(spark, data_dir, name, max_files_per_trigger) for name in ("subscriptions", "publications", "controls")]
    start_deliveries(*logs, out_dir, available_now=True, input_ended=input_ended)
    return deliveries_so_far(spark, out_dir)


# Deliveries plus one dead-letter row per released publication with no earlier subscription.
DELIVERIES_AND_DEAD_LETTERS_SQL = (
    RELEASE_CTE
    + """, delivered as (
  select r.seq as pub_seq, s.seq as sub_seq, r.topic, s.subscriber, r.value
  from released r join subscriptions s on s.topic = r.topic and s.seq < r.release_seq
)
select * from delivered
union all
select seq, null, topic, null, value from released r
where release_seq is not null and not exists (select 1 from subscriptions s where s.topic = r.topic and s.seq < r.release_seq)
"""
)

"""An always-on broker between two topics of byte records.

One topic brings subscriptions, publications and gate switches in one order, as
JSON messages. The other receives a record for every notification: the
subscriber as key and the publication's value as value. Each notification is
written in the batch that reads its release and carries its number among those
of its subscriber, so that a reader can restore their order and notice gaps.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from logtally.operators import ordered
from logtally.operators import pubsub as ps
from logtally.streaming.common import AppendLog, JobPaths, VersionedState, advance_mark, committed, high_mark, read_output, run_batches, set_aside_stale, write_batch
from logtally.streaming.pubsub import GATE_SCHEMA, HELD_SCHEMA, SUBS_SCHEMA, release_batch

MESSAGE = "kind string, key int, topic string, subscriber string, value string, is_on boolean"
KINDS = {"subscriptions": "sub", "publications": "pub", "controls": "ctl"}
MARK_SCHEMA = StructType([StructField("high_seq", LongType())])
COUNTS_SCHEMA = StructType([StructField("subscriber", StringType()), StructField("n", LongType())])
RECORD_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("pub_seq", LongType()),
        StructField("sub_seq", LongType()),
        StructField("position", LongType()),
    ]
)


def decode_messages(topic: DataFrame) -> DataFrame:
    """Typed messages (kind, seq, key, topic, subscriber, value, is_on) of byte records; ``seq`` is the record's offset.

    Records that hold no JSON or another kind of message get a null kind.
    """
    message = F.from_json(F.col("value").cast("string"), MESSAGE).alias("m")
    rows = topic.select(F.col("offset").alias("seq"), message).select("seq", "m.*")
    kind = F.create_map(*[F.lit(x) for pair in KINDS.items() for x in pair])[F.col("kind")]
    return rows.withColumn("kind", kind)


def numbered(notifications: DataFrame, counts: DataFrame, rows_per_bucket: int = ordered.ROWS_PER_BUCKET) -> DataFrame:
    """Add ``position``, which continues each subscriber's count ``n`` in order of release, publication and subscription."""
    rows = notifications.withColumn("order", F.struct("release_seq", "pub_seq", "sub_seq"))
    one = {"own": F.lit(1).cast("long")}
    rows = ordered.running_sums(rows, "order", one, by=["subscriber"], rows_per_bucket=rows_per_bucket)
    position = F.col("own") + F.coalesce("n", F.lit(0))
    return rows.join(counts, "subscriber", "left").withColumn("position", position).drop("order", "own", "n")


class TopicBroker:
    """What the broker remembers between batches: subscriptions, held publications, the gate and how much each subscriber got."""

    def __init__(self, spark: SparkSession, out_dir: str, forward: Callable[[DataFrame], None] | None = None):
        self.spark = spark
        self.forward = forward
        self.paths = JobPaths(spark, "broker", out_dir)
        self.subscriptions = AppendLog(spark, f"{self.paths.state}/subscriptions", SUBS_SCHEMA)
        self.held = VersionedState(spark, f"{self.paths.state}/held", HELD_SCHEMA)
        self.gate = VersionedState(spark, f"{self.paths.state}/gate", GATE_SCHEMA)
        self.counts = VersionedState(spark, f"{self.paths.state}/counts", COUNTS_SCHEMA)
        self.mark = VersionedState(spark, f"{self.paths.state}/mark", MARK_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        mark = high_mark(self.mark, batch_id)
        set_aside_stale(batch, mark, self.paths.root, batch_id)
        fresh = (batch if mark is None else batch.where(F.col("seq") > mark)).dropDuplicates(["seq"]).persist()
        self.subscriptions.append(batch_id, fresh.where("kind = 'sub'"))
        released, gate = release_batch(fresh, self.held.before(batch_id), self.gate.before(batch_id))
        released = ordered.materialize(released)

        # The release travels with the value through the match.
        matched = ps.deliveries(released.withColumn("value", F.struct("value", "release_seq")), self.subscriptions.before(batch_id + 1))
        counts = self.counts.before(batch_id)
        sent = numbered(matched.select("pub_seq", "sub_seq", "subscriber", "value.*"), counts)
        records = sent.withColumns({"key": F.col("subscriber").cast("binary"), "value": F.col("value").cast("binary")})
        write_batch(records.select(*RECORD_SCHEMA.fieldNames()), self.paths.output, batch_id)

        written = self.spark.read.schema(RECORD_SCHEMA).parquet(*committed(self.spark, f"{self.paths.output}/batch_id={batch_id}"))
        if self.forward:
            self.forward(written)
        new = written.groupBy(F.col("key").cast("string").alias("subscriber")).agg(F.max("position").alias("n"))
        self.counts.write(batch_id, counts.unionByName(new).groupBy("subscriber").agg(F.max("n").alias("n")))
        self.held.write(batch_id, ps.held(released))
        self.gate.write(batch_id, gate)
        advance_mark(self.mark, batch_id, mark, fresh)
        fresh.unpersist()
        batch.unpersist()


def start_broker(topic: DataFrame, out_dir: str, available_now: bool = False, forward: Callable[[DataFrame], None] | None = None) -> StreamingQuery:
    """Start the broker on a stream of byte records (``value`` and ``offset``), such as a topic with one partition as Spark reads it.

    Apart from copies, records must arrive in increasing offset; copies of
    earlier ones are set aside. Notifications go to ``out_dir`` as byte records,
    each exactly once, also if the broker is stopped at any time and started again.
    ``forward`` is called with each batch's records as they were written, to send
    them on, for example with :func:`logtally.sources.keyed.send_records`. A batch
    that is repeated after a failure is sent on again, with equal positions.
    The broker runs until it is stopped, or to the end of the present input with
    ``available_now``.
    """
    broker = TopicBroker(topic.sparkSession, out_dir, forward)
    return run_batches(decode_messages(topic), broker.process, broker.paths.checkpoint, available_now)


def notifications(spark: SparkSession, out_dir: str) -> DataFrame:
    """All notifications written so far, decoded."""
    rows = read_output(spark, JobPaths(spark, "broker", out_dir).output, RECORD_SCHEMA)
    return rows.select("pub_seq", "sub_seq", F.col("key").cast("string").alias("subscriber"), "position", F.col("value").cast("string").alias("value"))

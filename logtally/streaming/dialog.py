"""Streaming chat bot: replies to each question from the weather and name state at its arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from logtally.operators import dialog as dl
from logtally.operators import weather as wx
from logtally.session import scratch_path
from logtally.sources import read_table_stream
from logtally.streaming.common import LATEST, AppendLog, InOrder, JobPaths, VersionedState, read_output, run_batches, write_batch

BUFFER_SCHEMA = StructType(
    [StructField("city", StringType()), StructField("metric", StringType()), StructField("seq", LongType()), StructField("value", DoubleType())]
)
NAMES_SCHEMA = StructType([StructField("name", StringType()), StructField("first_seq", LongType())])
MESSAGE_SCHEMA = StructType(
    [
        StructField("kind", StringType()),
        StructField("seq", LongType()),
        StructField("chat_id", LongType()),
        StructField("content", StringType()),
        StructField("topic", StringType()),
        StructField("payload", StringType()),
    ]
)
REPLY_SCHEMA = StructType(
    [StructField("seq", LongType()), StructField("chat_id", LongType()), StructField("intent", StringType()), StructField("reply", StringType())]
)


def _as_metrics(buffers: DataFrame) -> DataFrame:
    """Stored buffer values back in the (seq, city, temperature, humidity) form, one metric per row."""
    return buffers.select(
        "seq",
        "city",
        F.when(F.col("metric") == "temperature", F.col("value")).alias("temperature"),
        F.when(F.col("metric") == "humidity", F.col("value")).alias("humidity"),
    )


def _as_registrations(names: DataFrame) -> DataFrame:
    """Stored names as register messages at their first seq."""
    none_s = F.lit(None).cast("string")
    return names.select(
        F.col("first_seq").alias("seq"), F.lit(None).cast("long").alias("chat_id"), F.lit("register").alias("intent"), none_s.alias("city"), "name"
    )


def read_messages(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The intents of the chat messages among ``rows`` and the values of the weather messages."""
    intents = dl.message_intents(rows.where(F.col("kind") == "chat").select("seq", "chat_id", "content")).drop("content")
    return intents, wx.read_metrics(rows.where(F.col("kind") == "tel"))


class Bot:
    """The state of a chat bot below ``out_dir``: recent weather values, registered names and messages that wait for the slower log."""

    def __init__(self, spark: SparkSession, out_dir: str, n: int):
        self.paths, self.n = JobPaths(spark, "answer_log", out_dir), n
        self.buffers = VersionedState(spark, f"{self.paths.state}/buffers", BUFFER_SCHEMA)
        self.names = AppendLog(spark, f"{self.paths.state}/names", NAMES_SCHEMA)
        self.merge = InOrder(spark, f"{self.paths.state}/order", MESSAGE_SCHEMA, ["chat", "tel"])

    def answer(self, intents: DataFrame, metrics: DataFrame, batch_id: int) -> DataFrame:
        """Replies to the questions among ``intents``, given the state before the batch and these weather values.

        The batch jobs answer them over these rows plus the state, which has everything that an answer can use.
        Names in the state come back as registrations, which get no reply, so all replies are to new messages.
        """
        all_metrics = _as_metrics(self.buffers.before(batch_id)).unionByName(metrics)
        all_intents = _as_registrations(self.names.before(batch_id)).unionByName(intents)
        return dl.answer_log(all_intents, all_metrics, self.n).where(F.col("seq").isNotNull())

    def process(self, batch: DataFrame | None, batch_id: int) -> None:
        # The replies and the next state both need what the messages say, so each text is read once for both.
        intents, metrics = (said.persist() for said in read_messages(self.merge.release(batch, batch_id, self.paths.root)))
        write_batch(self.answer(intents, metrics, batch_id), self.paths.output, batch_id)
        values = self.buffers.before(batch_id).unionByName(wx.metric_values(metrics).select(*BUFFER_SCHEMA.fieldNames()))
        self.buffers.write(batch_id, wx.last_n_values(values.dropDuplicates(["city", "metric", "seq"]), self.n))
        names = dl.registered_names(intents).select("name", "first_seq")
        self.names.append(batch_id, names.join(self.names.before(batch_id), "name", "left_anti"))
        for said in (intents, metrics):
            said.unpersist()


def start_answers(chat: DataFrame, telemetry: DataFrame, out_dir: str, n: int = 10, available_now: bool = False, input_ended: bool = False) -> StreamingQuery:
    """Start replying to each question once, in order of seq, from two streams that may arrive at different speeds.

    A message waits until both logs have passed its seq. What still waits when
    the present input is read is only answered for good once the input is
    declared to have ended; until then it waits for the next run.
    """
    bot = Bot(chat.sparkSession, out_dir, n)
    none_s = F.lit(None).cast("string")
    chats = chat.select(F.lit("chat").alias("kind"), "seq", "chat_id", "content", none_s.alias("topic"), none_s.alias("payload"))
    weather = telemetry.select(F.lit("tel").alias("kind"), "seq", F.lit(None).cast("long").alias("chat_id"), none_s.alias("content"), "topic", "payload")
    query = run_batches(chats.unionByName(weather), lambda batch, batch_id: bot.process(batch, 2 * batch_id), bot.paths.checkpoint, available_now)
    if available_now and input_ended and (flush := bot.merge.flush_id()) is not None:
        bot.process(None, flush)
    return query


def answers_so_far(spark: SparkSession, out_dir: str, n: int = 10) -> DataFrame:
    """All replies written, and those that would follow if neither log had anything more to say."""
    bot = Bot(spark, out_dir, n)
    written = read_output(spark, bot.paths.output, REPLY_SCHEMA).select(*REPLY_SCHEMA.fieldNames())
    ahead = bot.merge.ahead()
    return written if ahead.isEmpty() else written.unionByName(bot.answer(*read_messages(ahead), LATEST).select(*written.columns))


def stream_answer_log(spark: SparkSession, data_dir: str, n: int = 10, out_dir: str | None = None, max_files_per_trigger: int | None = None, input_ended: bool = False) -> DataFrame:
    """Read the chat and weather messages that have landed so far as streams; return the reply to each question."""
    out_dir = out_dir or scratch_path(spark, "answer_log")
    logs = [read_table_stream(spark, data_dir, name, max_files_per_trigger) for name in ("chat", "telemetry")]
    start_answers(*logs, out_dir, n, available_now=True, input_ended=input_ended)
    return answers_so_far(spark, out_dir, n)

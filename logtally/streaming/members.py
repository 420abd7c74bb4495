"""Streaming registry of names given to the chat bot."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from logtally.functions import text
from logtally.plans.dialog import INTENTS_CTE
from logtally.sources import read_table_stream
from logtally.streaming.common import JobPaths, run_to_files

MEMBER = "name string, first_seq bigint"

# Each registered name once, with the smallest seq of a message registering it.
NEW_MEMBERS_SQL = INTENTS_CTE + "select name, first_seq from registry"


def earliest(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Emit a name when it is new, and again when an earlier registration turns up late."""
    first = min(int(batch["seq"].min()) for batch in batches)
    if not state.exists or first < state.get[0]:
        state.update((first,))
        yield pd.DataFrame({"name": [key[0]], "first_seq": [first]})


def start_new_members(chat: DataFrame, out_dir: str, available_now: bool = False) -> StreamingQuery:
    """Start writing each name that a chat stream registers, with its first seq.

    The first seq of every name is kept in Spark's state store. A registration
    that arrives after later ones corrects the name with a second row, so
    :func:`members` takes the smallest.
    """
    named = chat.where(text.intent(F.col("content")) == "register").select(text.extract_name(F.col("content")).alias("name"), "seq")
    registrations = named.where("name is not null").groupBy("name")
    rows = registrations.applyInPandasWithState(earliest, MEMBER, "first_seq bigint", "append", GroupStateTimeout.NoTimeout)
    return run_to_files(rows, JobPaths(chat.sparkSession, "new_members", out_dir), available_now)


def members(spark: SparkSession, out_dir: str) -> DataFrame:
    """The names registered so far, each once with its smallest seq."""
    rows = spark.read.schema(MEMBER).parquet(JobPaths(spark, "new_members", out_dir).output)
    return rows.groupBy("name").agg(F.min("first_seq").alias("first_seq"))


def stream_new_members(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the chat that has landed so far as a stream and return each registered name with its first seq."""
    out_dir = out_dir or JobPaths(spark, "new_members").root
    start_new_members(read_table_stream(spark, data_dir, "chat", max_files_per_trigger), out_dir, available_now=True)
    return members(spark, out_dir)

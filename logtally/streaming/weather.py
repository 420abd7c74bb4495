"""Streaming per-city recent weather statistics with bounded buffers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from logtally.operators import weather as wx
from logtally.plans.weather import MESSAGES_CTE
from logtally.sources import read_table_stream
from logtally.streaming.common import JobPaths, newest_version, run_to_files

STATS = "city string, mean_temperature double, min_humidity double, max_humidity double, last_seq bigint, version bigint"
BUFFERS = "temperature_seqs array<bigint>, temperatures array<double>, humidity_seqs array<bigint>, humidities array<double>, last_seq bigint, version bigint"


def city_stats(n: int, evict_on_missing: bool) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """The function that keeps a city's last ``n`` values of either metric and emits their statistics when they change."""

    def newest(batch: pd.DataFrame, metric: str, seqs: list[int], values: list[float]) -> dict[int, float]:
        """The ``n`` newest values by seq, of those kept and those of a batch; copies count once."""
        own = batch[["seq", metric]].dropna()
        known = dict(zip(seqs, values, strict=True)) | dict(zip(own["seq"].tolist(), own[metric].tolist(), strict=True))
        return {seq: known[seq] for seq in sorted(known)[-n:]}

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        before = state.get if state.exists else ([], [], [], [], None, 0)
        *kept, last_seq, version = before
        temperatures, humidities = dict(zip(kept[0], kept[1], strict=True)), dict(zip(kept[2], kept[3], strict=True))
        for batch in batches:
            batch = batch.dropna(how="all", subset=["temperature", "humidity"])
            if len(batch):
                last_seq = max(int(batch["seq"].max()), -1 << 63 if last_seq is None else last_seq)
                temperatures = newest(batch, "temperature", [*temperatures], [*temperatures.values()])
                humidities = newest(batch, "humidity", [*humidities], [*humidities.values()])
        after = ([*temperatures], [*temperatures.values()], [*humidities], [*humidities.values()], last_seq)
        if after == (*(list(part) for part in kept), before[4]):
            return
        state.update((*after, version + 1))

        def counted(values: dict[int, float]) -> list[float]:
            # A buffer that shifts on every full message has lost a value if the newest message brought none.
            short = evict_on_missing and len(values) == n and last_seq not in values
            return [*values.values()][short:]

        warm, humid = counted(temperatures), counted(humidities)
        stats = (float(np.mean(warm)) if warm else None, min(humid, default=None), max(humid, default=None))
        yield pd.DataFrame([(key[0], *stats, last_seq, version + 1)], columns=["city", "mean_temperature", "min_humidity", "max_humidity", "last_seq", "version"])

    return update


def start_recent_stats(telemetry: DataFrame, out_dir: str, n: int = 10, available_now: bool = False, evict_on_missing: bool = False) -> StreamingQuery:
    """Start keeping each city's last ``n`` temperatures and humidities of a stream of weather messages.

    The buffers are in Spark's state store. A city's statistics are written when
    they change; the highest ``version`` counts. The values are those with the
    highest seq, so neither copies nor the split into batches matter.
    """
    rows = wx.message_values(telemetry).groupBy("city")
    stats = rows.applyInPandasWithState(city_stats(n, evict_on_missing), STATS, BUFFERS, "append", GroupStateTimeout.NoTimeout)
    return run_to_files(stats, JobPaths(telemetry.sparkSession, "recent_stats", out_dir), available_now)


def recent_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """The present statistics of every city."""
    return newest_version(spark.read.schema(STATS).parquet(JobPaths(spark, "recent_stats", out_dir).output), ["city"])


def stream_recent_stats(
    spark: SparkSession,
    data_dir: str,
    n: int = 10,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    evict_on_missing: bool = False,
) -> DataFrame:
    """Read the weather messages that have landed so far as a stream; return each city's recent statistics."""
    out_dir = out_dir or JobPaths(spark, "recent_stats").root
    start_recent_stats(read_table_stream(spark, data_dir, "telemetry", max_files_per_trigger), out_dir, n, True, evict_on_missing)
    return recent_stats(spark, out_dir)


# Per city after all input: last 10 temperatures' mean, last 10 humidities' range, last extracted seq.
RECENT_STATS_FINAL_SQL = (
    MESSAGES_CTE
    + """
, t as (select city, avg(temperature) m from (select *, row_number() over (partition by city order by seq desc) rn from metrics where temperature is not null) where rn <= 10 group by city),
h as (select city, min(humidity) lo, max(humidity) hi from (select *, row_number() over (partition by city order by seq desc) rn from metrics where humidity is not null) where rn <= 10 group by city),
l as (select city, max(seq) last_seq from metrics group by city)
select l.city, t.m as mean_temperature, h.lo as min_humidity, h.hi as max_humidity, l.last_seq
from l left join t on t.city = l.city left join h on h.city = l.city
"""
)

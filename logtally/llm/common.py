"""Small helpers shared by the corpus operators: words, word windows, tables and files."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from logtally.session import ensure_checkpoint_dir
from logtally.sources.tables import table_path

SLICE = 256  # texts turned into Python objects at a time


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one corpus table of ``data_dir`` as it is stored."""
    return spark.read.parquet(table_path(data_dir, name))


def free_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def settled(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that later steps don't repeat its work."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def utf8(texts: pa.Array) -> Iterator[bytes]:
    """The texts as UTF-8 bytes, a null as no bytes, a few at a time."""
    for start in range(0, len(texts), SLICE):
        for text in texts.slice(start, SLICE).cast(pa.binary()).to_pylist():
            yield text or b""


class WordHashes(dict):
    """64-bit hashes of words, remembered up to ``limit`` words."""

    def __init__(self, limit: int = 200_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


@cache
def _odd(i: int) -> np.uint64:
    return np.uint64(xxhash.xxh64_intdigest(i.to_bytes(4, "little")) | 1)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` neighbouring values; none if there are fewer."""
    n = len(values) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = values[:n] * _odd(0)
    for i in range(1, width):
        out += values[i : i + n] * _odd(i)
    out ^= out >> np.uint64(32)
    out *= _odd(width)
    out ^= out >> np.uint64(29)
    return out


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``width`` words that begins where ``starts`` is true."""
    edges = np.zeros(n + 1, np.int32)
    edges[: len(starts)] += starts
    edges[width : width + len(starts)] -= starts
    return np.cumsum(edges[:n]) > 0


def spans_of(hit: np.ndarray) -> list[tuple[int, int]]:
    """Runs of true values as (first, one past the last)."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))

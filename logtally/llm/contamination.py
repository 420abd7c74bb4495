"""Benchmark decontamination: find benchmark passages inside training texts.

Benchmark items become a hash set of word windows that every task holds.
Document windows are hashed and looked up; each hit is verified word by word.
A benchmark larger than ``BLOCK_BYTES`` is split into blocks that scan the
documents one after another, so what a task holds is bounded at any size.
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.common import covered, free_name, settled, spans_of, utf8, window_hashes

WIDTH = 13  # words in a window
BLOCK_BYTES = 8 << 20  # benchmark text broadcast at a time

# Words are runs of digits, ASCII letters in lower case and everything beyond ASCII.
NORMAL = bytes(c if c >= 0x80 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256))
FOUND = "struct<n_words:bigint,spans:array<struct<since:bigint,until:bigint>>,items:array<string>>"
FOUND_ARROW = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("since", pa.int64()), ("until", pa.int64())]))),
    ("items", pa.list_(pa.string())),
])


class Windows:
    """The windows of benchmark items (id, text), to be looked up by hash and verified by their words."""

    def __init__(self, items: list[tuple[str | None, str]], width: int):
        self.vocabulary: dict[bytes, int] = {}
        self.by_width: dict[int, dict[int, list]] = {}
        for item, text in items:
            words = (text or "").encode().translate(NORMAL).split()
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words], np.int64)
            own = min(width, len(ids))
            for i, h in enumerate(window_hashes(ids.view(np.uint64), own).tolist() if own else []):
                self.by_width.setdefault(own, {}).setdefault(h, []).append((ids[i : i + own].tobytes(), item))
        self.hashes = {own: np.sort(np.fromiter(table, np.uint64, len(table))) for own, table in self.by_width.items()}

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie in a benchmark window, and the ids of the items whose windows occur."""
        hit, items = np.zeros(len(words), bool), set()
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.concatenate([[0], np.cumsum(ids < 0)])
        for width, known in self.hashes.items():
            whole = np.flatnonzero(unknown[width:] == unknown[:-width])
            if not len(whole):
                continue
            hashes = window_hashes(ids.view(np.uint64), width)
            at = np.minimum(np.searchsorted(known, hashes[whole]), len(known) - 1)
            starts = np.zeros(len(hashes), bool)
            for i in whole[known[at] == hashes[whole]].tolist():
                own = ids[i : i + width].tobytes()
                same = [item for window, item in self.by_width[width][int(hashes[i])] if window == own]
                starts[i] = bool(same)
                items.update(same)
            hit |= covered(starts, width, len(words))
        return hit, items - {None}


def scan(windows: Windows, text: Column, before: Column) -> Column:
    """Struct ``FOUND`` for a text column, with what was found ``before`` included."""
    shared = SparkContext.getOrCreate().broadcast(windows)

    def run(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        found = []
        for raw, old in zip(utf8(texts), earlier, strict=True):
            words = raw.translate(NORMAL).split()
            hit, items = shared.value.find(words)
            if old.is_valid:
                for span in old["spans"].as_py():
                    hit[span["since"] : span["until"]] = True
                items.update(old["items"].as_py())
            spans = [{"since": since, "until": until} for since, until in spans_of(hit)] if hit.any() else []
            found.append({"n_words": len(words), "spans": spans, "items": sorted(items)})
        return pa.array(found, FOUND_ARROW)

    return F.arrow_udf(run, FOUND)(text, before)


def with_contamination(docs: DataFrame, benchmark: DataFrame, name: str, text: str = "text", width: int = WIDTH) -> DataFrame:
    """``docs`` with a struct column ``name``: ``n_words``, the ``spans`` of words
    that lie in a benchmark window, and the ids of the ``items`` whose windows occur.

    ``benchmark`` has ``item_id`` and ``text``. An item of fewer than ``width``
    words is one window; one without words has none. An item without an id
    marks words but is not listed. A null document has no words.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    docs = docs.withColumn(name, F.lit(None).cast(FOUND))
    for i in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).collect()
        docs = docs.withColumn(name, scan(Windows([tuple(row) for row in block], width), F.col(text), F.col(name)))
        if blocks > 1:
            docs = settled(docs)  # else one task would hold all blocks
    return docs


def n_hit(found: Column) -> Column:
    """Number of words inside benchmark windows."""
    return F.aggregate(found["spans"], F.lit(0).cast("long"), lambda n, span: n + span["until"] - span["since"])


def is_contaminated(found: Column) -> Column:
    """At least a twentieth of the words lie in benchmark windows."""
    return (n_hit(found) > 0) & (20 * n_hit(found) >= found["n_words"])


def cut_spans(text: Column, found: Column) -> Column:
    """The text without the words of the spans and what stands between them."""

    def run(texts: pa.Array, founds: pa.Array) -> pa.Array:
        kept = []
        for raw, found in zip(texts, founds, strict=True):
            text = raw.as_py()
            if text and found.is_valid and (spans := found["spans"].as_py()):
                data = text.encode()
                words = [m.span() for m in re.finditer(rb"[^ ]+", data.translate(NORMAL))]
                edges = [0, *(e for s in spans for e in (words[s["since"]][0], words[s["until"] - 1][1])), len(data)]
                text = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode()
            kept.append(text)
        return pa.array(kept, pa.string())

    return F.arrow_udf(run, "string")(text, found)


def decontaminate(docs: DataFrame, benchmark: DataFrame, spans_only: bool = False, text: str = "text") -> DataFrame:
    """The documents without contaminated ones or, with ``spans_only``, all documents without their benchmark passages.

    Other documents and all columns stay as they are, also an occasional
    passage in a long document that is not contaminated as a whole.
    """
    name = free_name(docs, "found")
    found = with_contamination(docs, benchmark, name, text)
    if spans_only:
        return found.withColumn(text, cut_spans(F.col(text), F.col(name))).drop(name)
    return found.where(~is_contaminated(F.col(name))).drop(name)

"""SimHash near-duplicates: documents whose fingerprints differ in a few bits.

A fingerprint summarises a text's word shingles in 64 bits. Linked
fingerprints are found by joining a binary trie with itself: pairs of nodes
are walked down together, every step adds the bit in which their paths differ,
and a pair is dropped once it has differed too often.

The trie is split for the cluster. Of ``budget + 1`` blocks of bits, two linked
fingerprints share at least one whole block. So the trie is built once for each
block, with that block's bits first, and only subtrees in which the whole first
block is equal need a join with themselves. Each subtree is one group of rows.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.common import settled, utf8

BITS = 64
SEED = 42
PIECE = 1 << 16  # shingles whose bits are counted at a time
SUBTREE_ROWS = 4_000  # fingerprints that a subtree should hold on average
GROUP_ROWS = 20_000  # a larger subtree is joined in pairs of parts
FRONTIER = 1 << 20  # node or leaf pairs held at a time


def fingerprint(text: bytes, shingle: int) -> int:
    """Each bit is 1 if it is set in over half of the hashed shingles; 0 for a text without words."""
    words = text.lower().split()  # of bytes: only A-Z and ASCII white space are meant
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    digests = b"".join([xxhash.xxh64_digest(part, SEED) for part in map(b" ".join, parts)])
    hashes = np.frombuffer(digests, np.uint8).reshape(-1, BITS // 8)
    ones = sum(np.unpackbits(hashes[i : i + PIECE], axis=1).sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), PIECE))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(text: str, shingle: int) -> Column:
    """Fingerprint of a text column as a signed 64-bit integer; a null text has no words."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t, shingle) for t in utf8(texts)], np.uint64).view(np.int64))

    return F.arrow_udf(run, "bigint")(F.col(text))


class Labels:
    """Connected sets of ``n`` elements, each labelled by its smallest element."""

    def __init__(self, n: int):
        self.of = np.arange(n)

    def join(self, i: np.ndarray, j: np.ndarray) -> None:
        while True:
            a, b = self.of[i], self.of[j]
            apart = a != b
            if not apart.any():
                return
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(self.of, np.maximum(a, b), np.minimum(a, b))
            while (self.of != (jump := self.of[self.of])).any():
                self.of = jump


def trie_components(prints: np.ndarray, same: int, budget: int) -> np.ndarray:
    """For each of the sorted, distinct fingerprints, the index of the smallest one that links lead to.

    Links join fingerprints that agree in the first ``same`` bits and differ
    in at most ``budget`` of the others. A trie node is a range of the sorted
    fingerprints, so a level is walked with a few array operations; at most
    ``FRONTIER`` pairs are held at a time.
    """
    n = len(prints)
    labels = Labels(n)
    ones = np.zeros((BITS, n + 1), np.int32)
    for bit in range(BITS):
        np.cumsum((prints >> np.uint64(BITS - 1 - bit)) & np.uint64(1), out=ones[bit, 1:])
    # Columns: first node from and to, second node from and to, bits that differ so far.
    todo = [(0, np.array([[0, n, 0, n, 0]], np.int64))]
    while todo:
        bit, pairs = todo.pop()
        if len(pairs) > FRONTIER // 4:
            todo += [(bit, part) for part in np.array_split(pairs, 8)]
            continue
        size = (pairs[:, 1] - pairs[:, 0]) * (pairs[:, 3] - pairs[:, 2])
        leaf = (size <= 64) & (bit >= same) if bit < BITS else np.ones(len(pairs), bool)
        if leaf.any():
            link_leaves(prints, pairs[leaf], size[leaf], budget, labels)
        pairs = pairs[~leaf]
        if not len(pairs):
            continue
        a0, a2, b0, b2, differ = pairs.T
        a1, b1 = (to - (ones[bit, to] - ones[bit, since]) for since, to in ((a0, a2), (b0, b2)))
        itself = a0 == b0
        steps = [(a0, a1, b0, b1, differ), (a1, a2, b1, b2, differ)]
        if bit >= same:
            steps.append((a0, a1, b1, b2, differ + 1))
            steps.append(tuple(x[~itself] for x in (a1, a2, b0, b1, differ + 1)))
        pairs = np.concatenate([np.stack(step, axis=1) for step in steps])
        alive = (pairs[:, 0] < pairs[:, 1]) & (pairs[:, 2] < pairs[:, 3]) & (pairs[:, 4] <= budget)
        alive &= (pairs[:, 0] != pairs[:, 2]) | (pairs[:, 1] - pairs[:, 0] > 1)  # a single leaf has no other
        if alive.any():
            todo.append((bit + 1, pairs[alive]))
    return labels.of


def link_leaves(prints: np.ndarray, pairs: np.ndarray, size: np.ndarray, budget: int, labels: Labels) -> None:
    """Compare all leaves below each pair of nodes and join those within the budget."""
    ends = np.cumsum(size)
    cuts = [0, *np.searchsorted(ends, np.arange(FRONTIER, ends[-1], FRONTIER)).tolist(), len(pairs)]
    for since, to in pairwise(sorted(set(cuts))):
        own, count = pairs[since:to], size[since:to]
        pair = np.repeat(np.arange(len(own)), count)
        k = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
        wide = (own[:, 3] - own[:, 2])[pair]
        i, j = own[pair, 0] + k // wide, own[pair, 2] + k % wide
        near = (i != j) & (np.bitwise_count(prints[i] ^ prints[j]) <= budget)
        labels.join(i[near], j[near])


def links(prints: DataFrame, budget: int) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct fingerprints ``prints.print`` as all pairs within ``budget`` bits do.

    A subtree yields at most one link for each of its fingerprints. One with
    more than ``GROUP_ROWS`` is dealt into parts and every two parts are joined,
    so that no task holds more than two of them.
    """
    edges = [round(i * BITS / (budget + 1)) for i in range(budget + 2)]
    narrowest = min(b - a for a, b in pairwise(edges))
    depth = min(narrowest, max(0, int(np.ceil(np.log2(max(1, prints.count()) / SUBTREE_ROWS)))))
    turned = [
        F.struct(F.lit(i).alias("block"), (F.shiftleft("print", a).bitwiseOR(F.shiftrightunsigned("print", BITS - a)) if a else F.col("print")).alias("turned"))
        for i, a in enumerate(edges[:-1])
    ]
    nodes = prints.select(F.inline(F.array(*turned))).withColumn("node", F.shiftrightunsigned("turned", BITS - depth) if depth else F.lit(0).cast("long"))
    parts = nodes.groupBy("block", "node").agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("turned"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = nodes.join(parts, ["block", "node"]).select("block", "node", "turned", part.alias("part"), other.alias("other"))
    dealt = dealt.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})

    def join(group: pd.DataFrame) -> pd.DataFrame:
        block = int(group["block"].iloc[0])
        values = np.sort(group["turned"].to_numpy().view(np.uint64))
        root = trie_components(values, edges[block + 1] - edges[block], budget)
        linked = np.flatnonzero(root != np.arange(len(root)))
        back = [(v << np.uint64(BITS - edges[block])) | (v >> np.uint64(edges[block])) if block else v for v in (values[linked], values[root[linked]])]
        return pd.DataFrame({"a": back[0].view(np.int64), "b": back[1].view(np.int64)})

    return dealt.groupBy("block", "node", "low", "high").applyInPandas(join, "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of the links (``a``, ``b``); the component is its smallest node.

    Each round points every node's larger neighbours, then the node and its
    smaller neighbours, at the smallest of them, until nothing changes. Both
    steps only need the smallest neighbour, which is aggregated before the
    shuffle, so a node with very many links is no burden.
    """

    def star(pairs: DataFrame, larger: bool) -> DataFrame:
        around = pairs.union(pairs.select("b", "a")) if larger else pairs
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        kept = around.where("b > a") if larger else pairs
        moved = kept.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return (moved if larger else moved.union(least)).where("a > b").distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    pairs = settled(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = None
    while (now := state(pairs)) != before:
        before = now
        pairs = settled(star(star(pairs, larger=True), larger=False))
    nodes = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(pairs.select("b", "b").distinct())


def near_duplicates(prints: DataFrame, budget: int) -> DataFrame:
    """(``print``, ``component_id``) for every distinct fingerprint of ``prints`` (``doc_id``, ``print``).

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    of at most ``budget`` differing bits; null if none of those documents has an id.
    """
    first = settled(prints.groupBy("print").agg(F.min("doc_id").alias("first")))
    found = components(links(first.select("print"), budget)).withColumnRenamed("node", "print")
    labelled = first.join(found, "print", "left").withColumn("component", F.coalesce("component", "print"))
    least = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    return labelled.join(least, "component").select("print", "component_id", "component", "first")


def drop_near_duplicates(docs: DataFrame, shingle: int, budget: int, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One document of each component, with its columns unchanged: the one with the smallest id.

    A document without an id goes before others only if no other is left. Of
    rows that share the smallest id one stays, whichever has the smallest hash
    over all columns; so does one of several identical rows. Texts without
    words (null texts too) have the fingerprint 0 and are one group.
    """
    printed = docs.select(F.struct("*").alias("row"), fingerprints(text, shingle).alias("print"))
    ids = settled(docs.select(F.col(doc_id).alias("doc_id"), fingerprints(text, shingle).alias("print")))
    groups = near_duplicates(ids, budget)
    # The group's document has the fingerprint whose first document comes first, the smaller one on ties.
    order = F.struct(F.col("first").isNull(), "first", "print")
    chosen = groups.groupBy("component").agg(F.min_by("print", order).alias("print")).select("print")
    rank = F.struct(F.col(f"row.{doc_id}").isNull(), F.col(f"row.{doc_id}"), F.xxhash64("row"))
    # Copies are reduced in every task before rows are dealt out by fingerprint, so very many of them are no burden.
    one = printed.groupBy("print").agg(F.min_by("row", rank).alias("row"))
    return one.join(chosen, "print", "left_semi").select("row.*")

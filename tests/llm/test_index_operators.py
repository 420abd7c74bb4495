"""Manifest, conversation trie and vector search, held against brute-force versions on small made-up rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtally.llm import manifest, nearest, prefix_trie


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """Root of ``nodes`` and every node's path as (left, right) siblings."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 16)
        for i in runs:
            run = nodes[i : i + 16]
            for j in range(len(run)):
                for leaf in below[i + j]:
                    paths[leaf].append(("".join(run[:j]), "".join(run[j + 1 :])))
        nodes, below = [sha(*nodes[i : i + 16]) for i in runs], [sum(below[i : i + 16], []) for i in runs]
    return nodes[0], paths


@pytest.fixture(scope="module")
def records(spark):
    """Ids of either sign, close together and far apart; groups of 1, 16, 17 and 300 records, one of them null."""
    rng = np.random.default_rng(1)
    rows = []
    for group, n in (("b", 1), (None, 16), ("é", 17), ("", 300)):
        ids = {*range(-5, n // 2 - 5), *rng.integers(-(1 << 62), 1 << 62, n).tolist(), (1 << 63) - 1, -(1 << 63)}
        rows += [(int(i), group, sha(f"{group}{i}"), "x") for i in sorted(ids)[:n]]
    return spark.createDataFrame(rows, "id long, group string, leaf string, `a.b` string")


def test_manifest_matches_a_plain_tree(records):
    rows = records.collect()
    groups = sorted({r["group"] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    own = {g: sorted((r for r in rows if r["group"] == g), key=lambda r: r["id"]) for g in groups}
    trees = {g: plain_tree([r["leaf"] for r in own[g]]) for g in groups}
    root, above = plain_tree([trees[g][0] for g in groups])
    want = {r["leaf"]: (trees[g][0], root, path + up) for g, up in zip(groups, above) for r, path in zip(own[g], trees[g][1])}

    placed = manifest.with_places(records, "group", "id", "leaf")
    assert placed.columns == ["id", "group", "leaf", "a.b", "place"]
    got = placed.select("leaf", "place", manifest.proof(F.col("place")), manifest.folded(F.col("leaf"), F.col("place")), manifest.folded(F.lit("0"), F.col("place"))).collect()
    assert len(got) == len(rows)
    for leaf, place, proof, folded, forged in got:
        path = [tuple(step) for step in place["path"]]
        assert (place["subroot"], place["root"], path) == want[leaf]
        assert proof == sha(*[a + b for a, b in path])
        assert folded == root != forged


def test_manifest_of_odd_rows(spark):
    schema = "doc_id long, source string, leaf string, place int"
    rows = [(1, "a", "f1", 0), (1, "a", "f1", 0), (1, "a", "f0", 0), (None, "a", "f3", 0), (2, "a", "f4", 0)]  # a repeated row, a clash, no id
    got = manifest.with_places(spark.createDataFrame(rows, schema), "source", "doc_id", "leaf").withColumn("ok", manifest.folded(F.col("leaf"), F.col("place")) == F.col("place.root")).collect()
    assert sorted((r["leaf"], r["ok"]) for r in got) == [("f0", True), ("f1", False), ("f1", False), ("f3", None), ("f4", True)]
    assert {r["place"]["root"] for r in got if r["place"]} == {sha("f0", "f4")}
    alone = manifest.with_places(spark.createDataFrame(rows[:1], schema), "source", "doc_id", "leaf").first()
    assert alone["place"]["subroot"] == alone["place"]["root"] == "f1" and alone["place"]["path"] == []
    assert manifest.with_places(spark.createDataFrame([], schema), "source", "doc_id", "leaf").count() == 0


def test_digest_tells_nulls_and_lengths_apart(spark):
    rows = spark.createDataFrame([(None, "é"), ("-", "é"), ("1:", ""), ("", "1:")], "a string, b string")
    got = [r[0] for r in rows.select(manifest.digest(F.col("a"), F.col("b"))).collect()]
    assert got == [sha("-", "2:é"), sha("1:-", "2:é"), sha("2:1:", "0:"), sha("0:", "2:1:")]


def plain_trie(convs):
    """Nodes of the trie of ``convs`` (id to turns), as the operator returns them."""
    members, children = {}, {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append((c, d == len(turns)))
    for node in members:
        children.setdefault(node[:-1], []).append(node) if node else None
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        own, below = members[node], children.get(node, [])
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + (len(own) - 1) * (len(node[-1][1]) if node else 0)
        parent = min(members[node[:-1]])[0] if node else None
        ends = ",".join(map(str, sorted(c for c, end in own if end)))
        rows.append((min(own)[0], len(node), parent, len(own), len(below), leaves[node], saved[node], sha(ends)))
    return sorted(rows, key=lambda r: r[:2])


@pytest.mark.parametrize("shard_bytes", [prefix_trie.SHARD_BYTES, 600, 40])
def test_trie_matches_a_plain_one_however_it_is_cut(spark, shard_bytes):
    """Made-up chats: many copies, long shared beginnings, one that ends where others go on, and one of 300 turns."""
    rng = np.random.default_rng(2)
    convs = {i: [("user", "hi")] * int(rng.integers(0, 3)) + [("bot", f"é{rng.integers(0, 3)}") for _ in range(int(rng.integers(1, 5)))] for i in range(150)}
    convs |= {1000 + i: [("user", "same"), ("bot", "answer"), ("user", "thanks")] for i in range(100)}
    convs |= {2000: [("user", "x")] * 300, 2001: [("user", "x")] * 299 + [("user", "y")], 2002: [("user", "same")]}
    rows = [(c, t, *turn) for c, turns in convs.items() for t, turn in enumerate(turns)]
    found = prefix_trie.conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = prefix_trie.prefix_trie(found, shard_bytes).collect()
    assert sorted((tuple(r) for r in got), key=lambda r: r[:2]) == plain_trie(convs)


def test_trie_of_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string, shard string"
    rows = [(1, None, None, None, "a"), (1, 0, "user", "b" * 100_000, "a"), (2, 5, "", "", "a"), (None, 0, "user", "lost", "a"), (3, 1, "u", "t", "a"), (3, 1, "u", "t", "a")]
    got = prefix_trie.prefix_trie(prefix_trie.conversations(spark.createDataFrame(rows, schema))).collect()
    convs = {1: [("", ""), ("user", "b" * 100_000)], 2: [("", "")], 3: [("u", "t")] * 2}
    assert sorted((tuple(r) for r in got), key=lambda r: r[:2]) == plain_trie(convs)
    turnless = spark.createDataFrame([(7, []), (8, [])], "conv_id long, turns array<struct<digest:string,tokens:long>>")
    assert [tuple(r) for r in prefix_trie.prefix_trie(turnless).collect()] == [(7, 0, None, 2, 0, 1, 0, sha("7,8"))]
    assert prefix_trie.prefix_trie(turnless.limit(0)).count() == 0


def plain_top(vectors, queries, k):
    return [
        (q, rank, v, -score)
        for q, own in queries.items()
        for rank, (score, v) in enumerate(sorted((-sum(a * b for a, b in zip(own, x)), v) for v, x in vectors.items() if v != q)[:k], 1)
    ]


@pytest.mark.parametrize("shard_rows", [nearest.SHARD_ROWS, 37])
def test_search_matches_comparing_all(spark, monkeypatch, shard_rows):
    """Made-up clusters, a third of all vectors equal, zero vectors, and shorter ones."""
    monkeypatch.setattr(nearest, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(nearest, "QUERY_ROWS", 5)
    rng = np.random.default_rng(4)
    centres = rng.integers(-200, 200, (6, 8))
    points = centres[rng.integers(0, 6, 300)] + rng.integers(-9, 9, (300, 8))
    points[100:200], points[200:203] = points[0], 0
    vectors = {i: p.tolist() for i, p in enumerate(points)} | {900: [], 901: [5, -3]}
    df = spark.createDataFrame([*vectors.items(), (None, [1]), (902, None)], "vec_id long, vector array<long>")
    queries = {i: v for i, v in vectors.items() if i % 7 == 0 or i > 899}
    got = nearest.top_k(df, df.where("vec_id % 7 = 0 or vec_id > 899"), 5)
    assert sorted(map(tuple, got.collect())) == sorted(plain_top(vectors, queries, 5))


def test_search_of_few_vectors_and_large_numbers(spark):
    schema = "vec_id long, vector array<long>"
    few = {1: [1 << 30, 1], 2: [1 << 30, 3], 3: [-(1 << 30), 2]}  # products beyond what floating point holds exactly
    df = spark.createDataFrame(list(few.items()), schema)
    assert sorted(map(tuple, nearest.top_k(df, df, 5).collect())) == sorted(plain_top(few, few, 5))
    assert nearest.top_k(df.limit(0), df.limit(0), 5).count() == 0
    assert nearest.top_k(df.limit(1), df.limit(1), 5).count() == 0

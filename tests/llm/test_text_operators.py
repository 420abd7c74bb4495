"""Operators that read texts, held against brute-force versions on small made-up documents."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from logtally.llm import contamination, quality, simhash, substrings
from logtally.llm.common import window_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOC = "doc_id long, text string, lang string, source string, n_chars long"


def words_of(text):
    return WORD.findall(text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with copies, near copies, shared passages, and odd texts."""
    rng = np.random.default_rng(3)
    vocabulary = [f"w{i}é" if i % 9 == 0 else f"Word{i}" for i in range(300)]
    own = [" ".join(rng.choice(vocabulary, n)) for n in (60, 90, 200, 40, 25, 500)]
    passage = " ".join(rng.choice(vocabulary, 30))
    near = own[2].split()
    near[100] = "changed"
    return [
        *own, own[0], " ".join(near), f"{own[1]} {passage}", f"{passage}\n{own[3]}", f"x {passage[:90]}", None, "", " \t\n ",
        "one two three", "again and again\n" * 40, "é\x1cb\xa0c d", own[5] * 30, "THE $$$ END%%% " * 30, passage.replace(" ", "  "),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i if i != 4 else None, t, None if i % 3 else "en", f"s{i % 2}", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], rows[8]], DOC)


def test_statistics_match_a_plain_count(docs):
    rows = docs.select("text", quality.text_statistics("text").alias("s")).collect()
    for text, s in rows:
        words = words_of(text)
        lines = [line for line in (text or "").split("\n") if words_of(line)]
        seen, repeats = {}, set()
        for i in range(len(words) - 7):
            seen.setdefault(tuple(words[i : i + 8]), []).append(i)
        for starts in seen.values():
            if len(starts) > 1:
                repeats.update(j for i in starts for j in range(i, i + 8))
        assert s["n_words"] == len(words)
        assert s["word_chars"] == sum(map(len, words))
        assert s["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert s["n_dup_lines"] == len(lines) - len(set(lines))
        assert s["n_repeat_words"] == len(repeats)


def test_label_model_trusts_rules_that_agree():
    # 900 documents with good votes, 60 that two rules reject, 40 that one rejects alone.
    patterns = np.array([[1, 1, 1], [-1, -1, 1], [1, 0, -1]])
    model = quality.fit_label_model(patterns, np.array([900.0, 60.0, 40.0]))
    bad, _, good = model.evidence().T
    score = np.log(model.good / (1 - model.good)) + (patterns < 0) @ bad + (patterns > 0) @ good
    assert (score > 0).tolist() == [True, False, False]


def test_good_documents_stay_whole(docs):
    clashing = docs.withColumn("statistics", F.lit("mine"))
    kept = quality.keep_good(clashing)
    assert kept.columns == clashing.columns
    ids = [row["doc_id"] for row in kept.collect()]
    assert {0, 1, 2, 3, 5} <= set(ids) and not {11, 12, 13, 14, 15, 18} & set(ids)
    assert ids.count(0) == 2
    assert quality.keep_good(docs.limit(0)).count() == 0


def brute_benchmark(text, items):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words, hit, found = pattern.findall((text or "").translate(lower)), set(), set()
    for item, passage in items:
        own = pattern.findall((passage or "").translate(lower))
        width = min(13, len(own))
        for window in {tuple(own[i : i + width]) for i in range(len(own) - width + 1)} if own else ():
            for i in range(len(words) - width + 1):
                if tuple(words[i : i + width]) == window:
                    hit.update(range(i, i + width))
                    found.add(item)
    return len(words), len(hit), found - {None}


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_benchmark_passages_are_found(spark, docs, texts, monkeypatch, block_bytes):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block_bytes)
    items = [(7, texts[10]), (12, texts[0][50:400].upper()), (3, "one Two, three"), (None, texts[1][:200]), (5, None), (6, ""), (8, texts[10])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.with_contamination(docs, benchmark, "n_words").collect()
    assert len(found) == docs.count()
    for row in found:
        n, hit, ids = brute_benchmark(row["text"], items)
        at = row["n_words"]
        assert (at["n_words"], sum(s["until"] - s["since"] for s in at["spans"]), set(at["items"])) == (n, hit, {str(i) for i in ids})


def test_decontamination_drops_documents_or_cuts_passages(spark, docs, texts):
    benchmark = spark.createDataFrame([(1, texts[9].split("\n")[0])], "item_id long, text string")
    ids = {r["doc_id"] for r in contamination.decontaminate(docs, benchmark).collect()}
    assert not {8, 9, 19} & ids and {0, 1, 2, 5, 11, 12, None} <= ids
    cut = {r["doc_id"]: r["text"] for r in contamination.decontaminate(docs, benchmark, spans_only=True).collect()}
    assert cut[0] == texts[0] and len(words_of(cut[9])) < len(words_of(texts[9])) and cut[9].endswith(texts[3])
    assert contamination.decontaminate(docs.limit(0), benchmark.limit(0)).count() == 0


def brute_fingerprint(text):
    import xxhash

    words = [w.encode() for w in words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_plain_count(docs):
    for text, found in docs.select("text", simhash.fingerprints("text", 4)).collect():
        assert found % 2**64 == brute_fingerprint(text)


def brute_components(prints, budget):
    of = {p: p for p in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= budget:
                    of[a] = of[b] = min(of[a], of[b])
    return of


@pytest.mark.parametrize("group_rows", [20_000, 15])
def test_linked_fingerprints_form_groups(spark, monkeypatch, group_rows):
    monkeypatch.setattr(simhash, "GROUP_ROWS", group_rows)
    rng = np.random.default_rng(5)
    prints = rng.integers(0, 2**63, 8).tolist()
    for p in list(prints):
        for _ in range(7):
            for b in rng.choice(64, rng.integers(1, 5), replace=False).tolist():
                p ^= 1 << b
            prints.append(p)
    signed = [p - (p >> 63 << 64) for p in prints]
    frame = spark.createDataFrame([(None if i == 0 else i, p) for i, p in enumerate(signed)], "doc_id long, print long")
    of = brute_components(prints, 4)
    least = {}
    for i, p in enumerate(prints):
        if i:
            least[of[p]] = min(least.get(of[p], i), i)
    found = {r["print"] % 2**64: r["component_id"] for r in simhash.near_duplicates(frame, 4).collect()}
    assert found == {p: least.get(of[p]) for p in prints}


def test_one_near_duplicate_stays(docs, texts):
    clashing = docs.withColumn("print", F.lit("mine")).withColumn("component", F.lit(1))
    kept = simhash.drop_near_duplicates(clashing, 4, 4)
    assert kept.columns == clashing.columns
    rows = kept.collect()
    ids = [r["doc_id"] for r in rows]
    assert len(ids) == len(set(ids)) and 0 in ids and 6 not in ids and 7 not in ids
    assert len([i for i in ids if i in (11, 12, 13)]) == 1
    assert all(r["text"] == texts[r["doc_id"]] for r in rows if r["doc_id"] is not None)
    assert simhash.drop_near_duplicates(docs.limit(0), 4, 4).count() == 0


@pytest.mark.parametrize("block_bytes", [8 << 20, 2_000])
def test_repeated_passages_go(docs, block_bytes):
    rows = docs.select("doc_id", "text").collect()
    rank = lambda i: float("inf") if i is None else i
    first = {}
    for doc_id, text in rows:
        words = words_of(text)
        for i in range(len(words) - 12):
            window = tuple(words[i : i + 13])
            first[window] = min(first.get(window, float("inf")), rank(doc_id))
    expected = []
    for doc_id, text in rows:
        words, gone = words_of(text), set()
        for i in range(len(words) - 12):
            if first[tuple(words[i : i + 13])] < rank(doc_id):
                gone.update(range(i, i + 13))
        expected.append((doc_id, len(words), len(gone), hashlib.md5(" ".join(w for i, w in enumerate(words) if i not in gone).encode()).hexdigest()))
    found = [(r["doc_id"], r["n_words"], sum(s["until"] - s["since"] for s in r["spans"]), hashlib.md5(r["text"].encode()).hexdigest()) for r in substrings.remove_repeats(docs, block_bytes=block_bytes).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert substrings.remove_repeats(docs.limit(0)).count() == 0


def test_equal_seeds_of_other_words_remove_nothing(monkeypatch):
    # Made-up texts of few words, and a hash so short that most seeds equal those of other words.
    monkeypatch.setattr(substrings, "window_hashes", lambda values, width: window_hashes(values, width) % np.uint64(50))
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(["a", "b", "c", "d"], 40)) for _ in range(30)]
    texts[20] = texts[19]
    blocks = [pa.table({"doc_id": range(i, i + 10), "text": texts[i : i + 10], "text_hash": range(10), "block": [i // 10] * 10}) for i in (0, 10, 20)]
    width, edges = 4, np.array([25], np.uint64)
    seeds = pa.concat_tables([substrings.index(b, width, edges) for b in blocks])
    found = pa.concat_tables([substrings.nearest_sources(seeds.filter(pc.equal(seeds["part"], part)), 3) for part in (0, 1)])
    claims = pa.concat_tables([substrings.factor(b, found.filter(pc.equal(found["block"], i)), width) for i, b in enumerate(blocks)])
    confirmed = pa.concat_tables([substrings.confirm(b, claims.filter(pc.equal(claims["source"], i)), width) for i, b in enumerate(blocks)])
    left = [row for i, b in enumerate(blocks) for row in substrings.without_factors(b, confirmed.filter(pc.equal(confirmed["block"], i)), width).to_pylist()]
    earlier, n_removed = set(), 0
    for text, row in zip(texts, left, strict=True):
        words = text.split()
        windows = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        repeated = {j for i, window in enumerate(windows) if window in earlier for j in range(i, i + width)}
        removed = {i for span in row["spans"] for i in range(span["since"], span["until"])}
        assert removed <= repeated
        n_removed += len(removed)
        earlier.update(windows)
    assert n_removed > 0

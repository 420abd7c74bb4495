"""Results of the corpus queries, held against plain Python on a small folder of made-up documents."""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np
import pytest
import xxhash

from logtally.llm import mixture, queries

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(11)
    own = [" ".join(rng.choice([f"Wört{i}" for i in range(400)], n)) for n in (80, 120, 300, 30, 14, 700)]
    near = own[5].replace(own[5].split()[350], "changed", 1)
    return [*own, own[1], near, f"{own[3]} tail", f"intro {own[0]}\n{own[4]}", None, "", " \n", "two words", own[4].upper()]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, text, f"s{i % 2}", "en", None) for i, text in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, source string, lang string, n_chars long").write.parquet(f"{root}/documents.parquet")
    items = [("b10", texts[4]), ("b9", "two WORDS"), ("b2", " ".join(texts[2].split()[40:60])), ("b3", None), ("b4", "never seen")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_repeated_passages(spark, folder, texts):
    expected, earlier = [], set()
    for i, text in enumerate(texts):
        words = words_of(text)
        windows = [tuple(words[j : j + 13]) for j in range(len(words) - 12)]
        gone = {k for j, window in enumerate(windows) if window in earlier for k in range(j, j + 13)}
        earlier.update(windows)
        expected.append((i, len(words), len(gone), sha256(" ".join(w for j, w in enumerate(words) if j not in gone))))
    assert sorted(map(tuple, queries.repeated_passages(spark, folder).collect())) == expected


def test_benchmark_overlap(spark, folder, texts):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = {r["item_id"]: pattern.findall((r["text"] or "").translate(LOWER)) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    expected = []
    for i, text in enumerate(texts):
        words, hit, found = pattern.findall((text or "").translate(LOWER)), set(), set()
        for item, own in items.items():
            width = min(13, len(own))
            windows = {tuple(own[j : j + width]) for j in range(len(own) - width + 1)} if own else set()
            for j in range(len(words) - width + 1):
                if tuple(words[j : j + width]) in windows:
                    found.add(item)
                    hit.update(range(j, j + width))
        expected.append((i, len(words), len(hit), len(found), sha256(",".join(sorted(found))), bool(hit) and 20 * len(hit) >= len(words)))
    columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert sorted(map(tuple, queries.benchmark_overlap(spark, folder).select(columns).collect())) == expected


def test_near_duplicate_groups(spark, folder, texts):
    prints = []
    for text in texts:
        words = words_of((text or "").translate(LOWER))
        shingles = [" ".join(words[j : j + 4]) for j in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)))
    group = list(range(len(prints)))
    for _ in prints:  # long enough for the smallest id to reach every member
        group = [min(g for g, other in zip(group, prints, strict=True) if (own ^ other).bit_count() <= 4) for own in prints]
    expected = [(i, f"{own:016x}", g) for i, (own, g) in enumerate(zip(prints, group, strict=True))]
    columns = ["doc_id", "fingerprint", "component_id"]
    assert sorted(map(tuple, queries.near_duplicate_groups(spark, folder).select(columns).collect())) == expected


def test_document_shards(spark, folder, texts):
    rows = queries.document_shards(spark, folder).collect()
    sizes = {i: (len((text or "").encode()) + 16, zlib.crc32((text or "").encode())) for i, text in enumerate(texts)}
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == sizes
    assert all(0 <= r["shard"] < queries.SHARDS and r["law"] == "bytes" and r["grown_shard"] is None for r in rows)
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_quality_verdicts(spark, folder, texts):
    rows = {r["doc_id"]: r for r in queries.quality_verdicts(spark, folder).collect()}
    assert sorted(rows) == list(range(len(texts)))
    for i, text in enumerate(texts):
        words = words_of(text)
        windows = [tuple(words[j : j + 8]) for j in range(len(words) - 7)]
        repeats = {k for j, window in enumerate(windows) if windows.count(window) > 1 for k in range(j, j + 8)}
        row = rows[i]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeats))
        assert row["base_failed"] == (len(words) < 20 or 100 * len(repeats) > 30 * len(words))
        assert row["kept"] in ((False,) if row["base_failed"] else (True, False))


def test_source_mix(spark, folder, texts):
    rows = {r["doc_id"]: r for r in queries.source_mix(spark, folder).collect()}
    sizes = {i: len(words_of(text)) for i, text in enumerate(texts)}
    assert {i: r["size"] for i, r in rows.items()} == sizes
    source_size = [sum(n for i, n in sizes.items() if i % 2 == source) for source in (0, 1)]
    total = sum(source_size)
    first = min(total * 5 / 7, 3 * source_size[0])
    second = min(total * 2 / 7 if first < 3 * source_size[0] else total - first, 3 * source_size[1])
    taken = [0, 0]
    for i, r in rows.items():
        assert r["source_size"] == source_size[i % 2]
        assert r["target"] == pytest.approx((first, second)[i % 2])
        assert 0 <= r["taken"] <= 3 * sizes[i]
        taken[i % 2] += r["taken"]
    assert all(abs(got - wanted) <= max(sizes.values()) / 2 for got, wanted in zip(taken, (first, second), strict=True))


def test_rates_of_few_documents_settle_soon(monkeypatch):
    """Sums over the documents are counted here, as each is a Spark job."""
    rng = np.random.default_rng(5)
    for n_sources in (1, 2, 5):
        for n in (1, 3, 15, 60):
            number, size, calls = rng.integers(0, n_sources, n), rng.lognormal(4, 2, n).astype(int), []

            def sums(light, plan, terms, number=number, size=size, calls=calls):
                calls.append(1)
                return np.stack([np.bincount(number, v, len(plan.names)) for v in terms(number, size, size)], axis=1)

            monkeypatch.setattr(mixture, "sums_by_source", sums)
            totals = np.bincount(number, size, n_sources)
            targets = mixture.source_targets({str(i): int(t) for i, t in enumerate(totals)}, [5, 2, 1], 3)
            plan = mixture.Plan(list(targets), totals.astype(float), np.array(list(targets.values())), 3)
            mixture.solve_rates(None, plan)
            assert len(calls) <= 40

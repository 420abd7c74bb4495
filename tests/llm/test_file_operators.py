"""Token files, archives, shards, mixes, toxicity and URL lists on small made-up rows."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logtally.llm import mixture, queries, sharding, tokens, toxicity, url_lists, warc

TEXTS = ["a<|endoftext|>b <|endoftext", "The quick brown fox", "a  b\n\n c\t", None, "", " lead  and trail  ", "don't! you'll see it's 12345", "é ü\x1c\x1d !!\x85x <|endoftext|>", "漢字 かな　x", "long text " * 20_000]


@pytest.mark.parametrize("bits", [1, 8])
def test_planes_round_trip(bits):
    for n in (1, 7, 8, 1000):
        ids = np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint32)
        assert (tokens.from_planes(tokens.to_planes(ids, bits), n, bits) == ids).all()


@pytest.mark.parametrize("bits", [1, 8])
def test_token_files_hold_what_the_tokenizer_gives(spark, bits):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    rows = [*enumerate(TEXTS), (None, "no id"), (3, "the id again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("start", F.lit("mine"))
    found = sorted(tokens.read_tokens(tokens.write_tokens(docs, path, plane_bits=bits)).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == [None, 0, 1, 2, 3, 3, 4, 5, 6, 7, 8, 9]
    start, expected = 0, defaultdict(list)
    for doc_id, text in rows:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected[doc_id].append((len(ids), zlib.crc32(ids.tobytes())))
    for r in found:
        assert r["start"] == start and (r["n_tokens"], r["ids_crc32"]) in expected[r["doc_id"]]
        start += r["n_tokens"]
    assert tokens.read_tokens(tokens.write_tokens(docs.limit(0), path)).count() == 0


def test_leading_apostrophes_are_encoded_as_in_the_text_alone():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    texts = [f"{quote}{word} (new-{word})" for word in ("tis", "the", "some", "many", "did", "red", "very", "llama", "x") for quote in ("'", "''", " '", "\n'")]
    for text, ids in zip(texts, tokens.Encoder(path).encode(texts), strict=True):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_texts_are_encoded_as_the_tokenizer_encodes_them_whole():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, encoder = Tokenizer.from_file(path), tokens.Encoder(path)
    # Made up for the test: letters, marks and all kinds of white space in any order.
    parts = [*"aest''  \t\n\r.,!$*(-_07\0\x1c\x85\xa0éßÀ×÷ɏɐжщ漢あ　\u1680\u2003\u2028\u200b😀", " the", "'ll ", "<|endoftext|>"]
    rng = np.random.default_rng(4)
    texts = ["".join(rng.choice(parts, size)) for size in rng.integers(0, 30, 4000)]
    column = pa.array(["before", *texts, None])
    for text, ids in zip([*texts, ""], encoder.encode(column.slice(1)), strict=True):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_repeated_words_are_looked_up_once_for_many_texts():
    class Counted(dict):
        looked_up = 0

        def __getitem__(self, piece):
            self.looked_up += 1
            return super().__getitem__(piece)

    encoder = tokens.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder.known = Counted()
    ids = encoder.encode(["one two three. " * 100] * 50)
    assert len(ids) == 50 and {len(i) for i in ids} == {401}
    assert encoder.known.looked_up <= 10


def test_portions_cover_all_texts(monkeypatch):
    monkeypatch.setattr(tokens, "PORTION", 10)
    texts = pa.array(["a" * n for n in (3, 4, 5, 50, 0, 1, 9)] + [None, ""])
    found = list(tokens.portions(texts))
    assert [i for since, end in found for i in range(since, end)] == list(range(len(texts)))
    assert len(found) > 2 and all(end - since == 1 or sum(len(t or "") for t in texts.slice(since + 1, end - since - 1).to_pylist()) <= 10 for since, end in found)


def test_archives_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 2000)
    pages = [(i, f"http://h/{i}" if i % 4 else None, text) for i, text in enumerate([*TEXTS, TEXTS[0], TEXTS[0], "a\r\n\r\nb"])]
    pages += [(None, "http://no/id", TEXTS[0]), (None, None, "alone"), pages[10]]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("sha1", F.lit("mine"))
    index = warc.write_archives(frame, "2026-01-01T00:00:00Z")
    largest = {}
    for page, _, html in pages:
        if page is not None:
            largest[html or ""] = max(largest.get(html or "", -1), page)
    expected = Counter()
    for page, _, html in pages:
        data = (html or "").encode()
        response = largest.get(html or "")
        other = response if response != page else None
        expected[page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if other is None else "revisit", other] += 1
    assert Counter(map(tuple, warc.read_archives(index).collect())) == expected
    by_page = {page: html for page, _, html in pages}
    for row in index.where("page_id in (5, 8, 11)").collect():
        fields, payload = warc.read_record(row["path"], row["frame"], row["position"])
        assert fields["WARC-Type"] == "response" and payload.decode() == by_page[row["page_id"]]
    assert warc.read_archives(warc.write_archives(frame.limit(0), "2026-01-01T00:00:00Z")).count() == 0


def test_small_payloads_are_never_revisits(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcdef"), (4, "u", "abcdef")], "page_id long, url string, html string")
    kinds = {r["page_id"]: r["record_type"] for r in warc.read_archives(warc.write_archives(pages, "2026-01-01T00:00:00Z", least_bytes=3)).collect()}
    assert kinds == {1: "response", 2: "response", 3: "revisit", 4: "response"}


@pytest.mark.parametrize("range_rows", [100_000, 40])
def test_shards_are_even_and_gapless(spark, monkeypatch, range_rows):
    monkeypatch.setattr(sharding, "RANGE_ROWS", range_rows)
    rng = np.random.default_rng(2)
    # A third of the records share one text, and some have no id.
    rows = [(i if i % 50 else None, "copy" if i % 3 == 0 else f"t{i}", int(rng.integers(16, 400))) for i in range(3000)]
    records = spark.createDataFrame(rows, "doc_id long, text string, size long").withColumns({c: F.lit("mine") for c in ("range", "first", "bytes_before", "a.b")})
    placed = sharding.assign_shards(records, 7, "size", ["text", "doc_id"])
    assert placed.columns == [*records.columns, "place"]
    found = placed.select("size", "range", "place.*").collect()
    assert len(found) == len(rows) and {r["range"] for r in found} == {"mine"}
    sizes, slots = Counter(), defaultdict(list)
    for r in found:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) - min(sizes.values()) <= 800
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(records.limit(0), 7, "size", ["text", "doc_id"]).count() == 0


def test_targets_share_what_capped_sources_leave():
    targets = mixture.source_targets({"a": 10, "b": 500, None: 490, "c": 0}, [5, 2, 1], 3)
    assert targets["a"] == 30 and targets["c"] == 0
    assert sum(targets.values()) == pytest.approx(1000)
    assert targets["b"] / targets[None] == pytest.approx(2 / 5)
    assert mixture.source_targets({}, [1], 3) == {}


def test_mix_meets_its_targets(spark):
    rng = np.random.default_rng(4)
    rows = [(i, "w " * int(rng.integers(0, 300)), [None, "a", "b", "b", "b"][i % 5]) for i in range(2000)]
    docs = spark.createDataFrame([*rows, rows[1], (None, None, "a"), (5000, "", "empty")], "doc_id long, text string, source string").withColumn("size", F.lit("mine"))
    counted = docs.withColumn("n", mixture.n_words())
    mixed = mixture.with_copies(counted, "n", "source", ["doc_id"], [5, 2, 1]).collect()
    taken, target = Counter(), {}
    for r in mixed:
        assert 0 <= r["mix"]["copies"] <= 3
        taken[r["source"]] += r["mix"]["copies"] * r["n"]
        target[r["source"]] = r["mix"]["target"]
    assert all(taken[s] == pytest.approx(target[s], rel=0.01) for s in target)
    repeated = mixture.mix(docs, [5, 2, 1])
    assert repeated.columns == docs.columns
    words = dict(repeated.groupBy("source").agg(F.sum(mixture.n_words())).collect())
    assert all(words.get(s, 0) == pytest.approx(target[s], rel=0.01) for s in target)
    assert mixture.mix(docs.limit(0), [5, 2, 1]).count() == 0


def test_network_finds_words_that_mark_a_class():
    rng = np.random.default_rng(6)
    words = toxicity.WordFeatures()

    def text(marked):
        own = [f"w{i}".encode() for i in rng.integers(0, 500, 40)]
        if marked:  # an invented insult with a varying ending
            own[rng.integers(40)] = b"grumbl" + bytes(rng.integers(97, 123, 2).tolist())
        return words.of(b" ".join(own))

    labels = np.arange(400) % 2
    net = toxicity.train([text(m) for m in labels], labels)
    held = [(text(m), m) for m in np.arange(100) % 2]
    right = sum((net.score(t) >= 0.5) == bool(m) for t, m in held)
    assert right >= 95
    assert 0 <= net.score(words.of(b"")) < 0.5


def test_toxicity_without_labels_still_scores(spark):
    """Made-up rows: nulls, a repeated row, a very long text, and columns that the operator uses itself."""
    rows = [(1, "some words", "en", 0), (2, None, None, 1), (3, "", "en", None), (1, "some words", "en", 0), (4, "long text " * 100_000, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").withColumns({"pick": F.lit("x"), "check": F.lit("y")})
    for labels in (frame, frame.where("toxic = 0"), frame.limit(0)):
        net = toxicity.fit(frame.drop("toxic"), labels)
        scores = [r[0] for r in frame.select(toxicity.toxicity(net)).collect()]
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[3]
        assert frame.limit(0).select(toxicity.toxicity(net)).count() == 0


def test_toxicity_learns_from_every_labelled_text(spark):
    """Made-up texts of one word each: three in four change the vector of their word, the others only calibrate."""
    words = [f"{i * 7919 % 99_991:05}" for i in range(10_000)]
    docs = spark.createDataFrame([(i, word, "en", i % 2) for i, word in enumerate(words)], "doc_id long, text string, lang string, toxic int")
    trained = docs.where("pmod(xxhash64(string(doc_id)), 4) <> 0").select("text").collect()
    assert 7_000 < len(trained) < 8_000
    moved = (toxicity.fit(docs.drop("toxic"), docs).vectors != toxicity.train([], np.array([])).vectors).any(axis=1)
    assert np.mean([moved[toxicity.features(row.text.encode())[-1]] for row in trained]) > 0.98


def test_toxicity_ranks_held_out_documents(spark, data_root):
    """Of a toxic and a harmless document that were not learned from, the toxic one scores higher nine times in ten."""
    folder = os.path.join(data_root, "sf0.1")
    found = queries.toxicity_scores(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("toxic is not null")
    marks = {0: [], 1: []}
    for score, toxic in found.select("score", "toxic").collect():
        marks[toxic].append(score)
    harmless, toxic = (np.array(marks[c]) for c in (0, 1))
    assert len(toxic) > 20 and np.mean(toxic[:, None] > harmless) > 0.9


def test_captures_are_judged_by_the_list_of_their_time(spark):
    day = lambda d: dt.datetime(2026, 3, d)
    entries = [
        ("Bad.com", "spam", "add", day(5)), ("bad.com", "spam", "add", day(6)), ("bad.com", "spam", "remove", day(10)), ("bad.com", "spam", "add", day(20)),
        ("ok.org/ads/x", "ads", "add", day(1)), (None, "ads", "add", day(1)), ("ok.org", "ads", "add", None), ("odd.net", "ads", "remove", day(1)),
        ("tie.net", "ads", "add", day(3)), ("tie.net", "ads", "remove", day(3)),
    ]
    captures = [
        (1, "http://www.BAD.com./a?b", day(4), []), (2, "https://u:p@bad.com:80/", day(5), ["spam"]), (3, "http://bad.com", day(10), []), (4, "http://bad.com#x", day(25), ["spam"]),
        (5, "http://ok.org/ads//x/y.html?z", day(9), ["ads"]), (6, "http://ok.org/ads/xy", day(9), []), (7, "http://notbad.com/", day(7), []), (8, None, day(7), []),
        (9, "http://bad.com", None, []), (10, "no url", day(7), []), (11, "http://tie.net/", day(4), []), (None, "http://bad.com", day(7), ["spam"]), (2, "https://u:p@bad.com:80/", day(5), ["spam"]),
    ]
    frame = spark.createDataFrame([c[:3] for c in captures], "page_id long, url string, fetched_at timestamp")
    listed = spark.createDataFrame(entries, "key string, list string, action string, at timestamp")
    found = url_lists.judge_captures(frame, listed).collect()
    key = lambda row: str(row)
    assert sorted(((r["page_id"], r["url"], r["lists"], r["blocked"]) for r in found), key=key) == sorted(((c[0], c[1], c[3], bool(c[3])) for c in captures), key=key)
    assert url_lists.judge_captures(frame.limit(0), listed.limit(0)).count() == 0


def blocked_pages(spark, keys: list[str], urls: list[str]) -> list[str]:
    """Those of ``urls`` that a list with ``keys`` blocks."""
    day = dt.datetime(2026, 3, 1)
    frame = spark.createDataFrame([(i, url, day) for i, url in enumerate(urls)], "page_id long, url string, fetched_at timestamp")
    listed = spark.createDataFrame([(key, "ads", "add", day) for key in keys], "key string, list string, action string, at timestamp")
    return [r["url"] for r in url_lists.judge_captures(frame, listed).where("blocked").orderBy("page_id").collect()]


def test_listed_paths_match_with_capitals_and_final_slashes(spark):
    keys = ["OK.org/Ads/X", "ok.org/track/", "ok.org//a//b", "Dot.net./P", "whole.com/", "/org"]
    named = ["http://Ok.org/Ads/X/y", "http://ok.org/track", "http://ok.org/track/1", "http://ok.org/a/b", "http://dot.net/P", "http://whole.com/"]
    others = ["http://ok.org/ads/x", "http://ok.org/tracks", "http://ok.org/A/b", "http://dot.net/p"]
    assert blocked_pages(spark, keys, named + others) == named


def test_listed_paths_can_be_deep(spark):
    path = "/".join(f"d{i}" for i in range(40))
    assert blocked_pages(spark, [f"ok.org/{path}/bad.zip"], [f"http://ok.org/{path}/bad.zip?v=1", f"http://ok.org/{path}/good.zip"]) == [f"http://ok.org/{path}/bad.zip?v=1"]

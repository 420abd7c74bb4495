"""The corpus operators applied to the corpus tables of a data folder.

Each query takes a session and the folder and returns one row for each document
or page. Where an operator's real output is a text, a span or a file, the query
reports digests of it, so that results stay small and can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm import contamination, mixture, nearest, quality, sharding, simhash, substrings, tokens, toxicity, warc
from logtally.llm.common import read_corpus, settled

SHARDS = 40
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
MOST_COPIES = 3
SHINGLE, MOST_BITS = 4, 4
WARC_DATE = "2026-03-01T00:00:00Z"
SCALE, NEIGHBOURS = 256, 5  # steps that a unit of a vector is divided into, and hits for each query
QUERY_EVERY = 50  # vectors whose id this divides are searched for
FOLDS = 5  # one fold of the labelled documents is never learned from


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether the weighted rules keep it."""
    docs = read_corpus(spark, data_dir, "documents")
    measured = settled(docs.select("doc_id", quality.text_statistics("text").alias("statistics")))
    model = quality.learn_rules(measured, "statistics")
    shown = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = measured.withColumn("verdict", quality.verdict(F.col("statistics"), model))
    return judged.select("doc_id", *[f"statistics.{name}" for name in shown], "verdict.*")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination.with_contamination(docs, read_corpus(spark, data_dir, "benchmark"), "found")
    at = F.col("found")
    return found.select(
        "doc_id",
        at["n_words"].alias("n_words"),
        contamination.n_hit(at).alias("n_hit"),
        F.size(at["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(at["items"]), ","), 256).alias("items_sha256"),
        contamination.is_contaminated(at).alias("contaminated"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document; shards are nearly equal in bytes."""
    docs = read_corpus(spark, data_dir, "documents")
    records = docs.select("doc_id", shard_size().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.xxhash64("text").alias("content"))
    placed = sharding.assign_shards(records, SHARDS, "size", ["content", "doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "place.shard", "place.slot", F.lit(None).cast("int").alias("grown_shard"))


def shard_size():
    """Bytes that a document takes in a shard: its text in UTF-8 and 16 for its header."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC bundles and describe the records read back from them."""
    return warc.read_archives(warc.write_archives(read_corpus(spark, data_dir, "pages"), WARC_DATE))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix with target weights for the sources takes."""
    docs = read_corpus(spark, data_dir, "documents")
    counted = docs.select("doc_id", "source", mixture.n_words().alias("size"), F.xxhash64("text").alias("content"))
    mixed = mixture.with_copies(counted, "size", "source", ["doc_id", "content"], SOURCE_WEIGHTS, MOST_COPIES)
    taken = F.col("mix.copies") * F.col("size")
    return mixed.select("doc_id", "size", "mix.source_size", "mix.target", taken.alias("taken"), "mix.rate", "mix.copies")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest document id that its links lead to."""
    docs = read_corpus(spark, data_dir, "documents")
    prints = settled(docs.select("doc_id", simhash.fingerprints("text", SHINGLE).alias("print")))
    groups = simhash.near_duplicates(prints, MOST_BITS).select("print", "component_id")
    fingerprint = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return prints.join(groups, "print").select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from all labelled ones but a held-out fold."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    labels = read_corpus(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out)
    net = toxicity.fit(docs, labels)
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity.toxicity(net).alias("score"), toxicity.threshold(net).alias("threshold"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "threshold", (F.col("score") >= F.col("threshold")).alias("flagged"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that documents with smaller ids have too."""
    left = substrings.remove_repeats(read_corpus(spark, data_dir, "documents"))
    n_removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["until"] - span["since"])
    return left.select("doc_id", "n_words", n_removed.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents, write the ids to plane files and describe what is read back from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return tokens.read_tokens(tokens.write_tokens(read_corpus(spark, data_dir, "documents"), tokenizer))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector, in whole steps of 1/256."""
    stored = read_corpus(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("values"))
    # Infinity and NaN fail the comparison with the largest double, or are greater.
    usable = F.forall("values", lambda x: x.isNotNull() & (F.abs(x) <= F.lit(1.7976931348623157e308)))
    vectors = stored.where(F.col("values").isNotNull() & usable).select("vec_id", F.transform("values", lambda x: F.floor(SCALE * x)).alias("vector"))
    return nearest.top_k(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS)

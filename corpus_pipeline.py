"""From raw documents to sharded training data, in five stages.

Each stage takes the documents that the one before kept. ``run`` applies them
to a data folder and writes every stage's result to the shared checkpoint folder:

1. drop documents that the weighted quality rules reject,
2. keep one document of each group of near duplicates,
3. drop documents that repeat benchmark items,
4. repeat or leave out documents so that sources meet their target weights,
5. assign the result to shards of equal size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm import contamination, mixture, quality, sharding, simhash
from logtally.llm.common import free_name, read_corpus
from logtally.llm.queries import MOST_BITS, MOST_COPIES, SHARDS, SHINGLE, SOURCE_WEIGHTS, shard_size
from logtally.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs, SHINGLE, MOST_BITS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return contamination.decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixture.mix(docs, SOURCE_WEIGHTS, MOST_COPIES)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with ``shard`` and ``slot``; a document's copies stand side by side."""
    size, content = free_name(docs, "size"), free_name(docs, "content")
    sized = docs.withColumns({size: shard_size(), content: F.xxhash64("text")})
    placed = sharding.assign_shards(sized, SHARDS, size, [content, "doc_id"])
    return placed.select(*[c for c in docs.columns if c.lower() not in ("shard", "slot", "place")], "place.shard", "place.slot")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("source mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the last one's result."""
    docs, folder = read_corpus(spark, sf_dir, "documents"), scratch_path(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

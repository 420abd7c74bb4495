"""Exact search for the highest inner products with an index of distances to pivots.

Every vector gets one more coordinate, so that all are equally long; then the
vectors with the highest inner product are the nearest ones, and the triangle
inequality holds. A vector is keyed by its nearest pivot and its distance to
it. Sorted by that key the vectors form rings around the pivots, and a vector in
a ring can't be nearer to a query than the ring is.

A query first looks into the ring that it would lie in itself. What it finds
there rules out most other rings. Inside a ring the search starts at the query's
own distance and widens on both sides until nothing further out can be better.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.common import settled

PIVOTS = 64
SAMPLE = 4_000  # vectors that the pivots are fitted to
SHARD_ROWS = 16_384  # vectors searched together
MOST_SHARDS = 100_000  # every task knows the rings of all shards; above 1.6 billion vectors the shards grow instead
QUERY_ROWS = 4_096  # queries that meet a shard in one task
STEP = 256  # vectors on either side that a search begins with
EXACT = float(1 << 26)  # inner products of vectors up to this length are exact in floating point

VECTOR = "vec_id bigint, vector array<bigint>"
ANSWER = "query_id bigint, vec_id bigint, score bigint"


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows of ``width`` whole numbers, 0 where a vector is shorter."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths, values = pc.list_value_length(column).to_numpy(), column.flatten().to_numpy()
    if (lengths == width).all():
        return values.reshape(-1, width)
    rows = np.zeros((len(lengths), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = values
    return rows


@dataclass
class Rings:
    """What every task knows: the pivots, and from where to where each shard's rings reach."""

    width: int  # coordinates of a vector
    square: float  # squared length that every vector is brought to
    pivots: np.ndarray
    shard: np.ndarray  # of each ring, as are the next three
    pivot: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors with the coordinate that makes them equally long."""
        x = vectors.astype(float)
        return np.column_stack([x, np.sqrt(np.maximum(self.square - (x * x).sum(axis=1), 0))])

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Distance from every point to every pivot."""
        squares = (points * points).sum(axis=1)[:, None] + (self.pivots * self.pivots).sum(axis=1)
        return np.sqrt(np.maximum(squares - 2 * points @ self.pivots.T, 0))

    def of_queries(self, queries: np.ndarray) -> np.ndarray:
        """Distance from every query to every pivot; a query's own last coordinate is 0."""
        return self.distances(np.column_stack([queries.astype(float), np.zeros(len(queries))]))

    def reach(self, query: np.ndarray, score: float) -> float:
        """How far from a query a vector with this score is; a little more, for rounding."""
        q = query.astype(float)
        return float(np.sqrt(max(0.0, q @ q + self.square - 2 * score)) + 1e-6 * np.sqrt(self.square) + 1e-6)


def fit_pivots(sample: np.ndarray, n: int, seed: int = 5) -> np.ndarray:
    """Centres of ``n`` clusters of the sample, or fewer if it has fewer different points."""
    sample = np.unique(sample, axis=0)
    centres = np.random.default_rng(seed).permutation(sample)[:n]
    for _ in range(8):
        nearest = ((centres * centres).sum(axis=1) - 2 * sample @ centres.T).argmin(axis=1)
        centres = np.array([sample[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)])
    return centres


def build_index(vectors: DataFrame) -> tuple[DataFrame, Rings]:
    """``vectors`` (``vec_id``, ``vector``) by pivot and distance in shards, and the shards' rings."""
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    rows, width, most = vectors.agg(F.count("*"), F.max(F.size("vector")), F.max(square)).first()
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()
    none = np.empty(0)
    rings = Rings(width or 0, most or 0.0, np.empty((0, 0)), none, none, none, none)
    if rows:
        rings.pivots = fit_pivots(rings.lifted(matrix(sample["vector"], rings.width)), PIVOTS)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                distances = rings.distances(rings.lifted(matrix(batch.column("vector"), rings.width)))
                pivot = distances.argmin(axis=1)
                yield pa.record_batch([*batch.columns, pa.array(pivot.astype(np.int32)), pa.array(distances[np.arange(len(pivot)), pivot])], ["vec_id", "vector", "pivot", "distance"])

    shards = min(-(-rows // SHARD_ROWS) or 1, MOST_SHARDS)
    order = ["pivot", "distance", "vec_id"]
    keys = vectors.mapInArrow(keyed, f"{VECTOR}, pivot int, distance double")
    index = settled(keys.repartitionByRange(shards, *order).withColumn("shard", F.spark_partition_id()))
    found = index.groupBy("shard", "pivot").agg(F.min("distance").alias("low"), F.max("distance").alias("high")).toArrow()
    rings.shard, rings.pivot, rings.low, rings.high = (found[c].to_numpy() for c in ("shard", "pivot", "low", "high"))
    return index, rings


def route(queries: DataFrame, shared: Broadcast, home: bool) -> DataFrame:
    """The shards that each query has to search, as rows (``shard``, ``query_id``, ``query``, ``floor``).

    With ``home`` that is the one whose ring is nearest, otherwise all others
    that may hold a score of at least ``floor``, the lowest one that still counts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rings: Rings = shared.value
        for batch in batches:
            if not batch.num_rows or not len(rings.shard):
                continue
            vectors = matrix(batch.column("query"), rings.width)
            floors = batch.column("floor").to_numpy(zero_copy_only=False)
            row, shard = [], []
            for i, (query, own) in enumerate(zip(vectors, rings.of_queries(vectors), strict=True)):
                centre = own[rings.pivot]
                gap = np.maximum(np.maximum(rings.low - centre, centre - rings.high), 0)
                nearest = rings.shard[np.lexsort((rings.shard, centre, gap))[0]]
                if home:
                    wanted = [nearest]
                else:
                    near = gap <= rings.reach(query, floors[i]) if np.isfinite(floors[i]) else np.ones(len(gap), bool)
                    wanted = np.setdiff1d(rings.shard[near], [nearest])
                shard.append(wanted)
                row.append(np.full(len(wanted), i))
            taken = batch.take(pa.array(np.concatenate(row)))
            yield pa.record_batch([pa.array(np.concatenate(shard).astype(np.int32)), *taken.columns], ["shard", *taken.schema.names])

    return queries.select("query_id", "query", "floor").mapInArrow(run, "shard int, query_id bigint, query array<bigint>, floor double")


class Search:
    """One shard's vectors, sorted by pivot and distance."""

    def __init__(self, shard: pa.Table, rings: Rings):
        shard = shard.sort_by([("pivot", "ascending"), ("distance", "ascending"), ("vec_id", "ascending")])
        kind = float if rings.square < EXACT**2 else np.int64
        self.rings, self.kind = rings, kind
        self.ids, self.distance = shard["vec_id"].to_numpy(), shard["distance"].to_numpy()
        self.vectors = matrix(shard["vector"], rings.width).astype(kind)
        pivots = shard["pivot"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(pivots)) + 1).tolist(), len(pivots)]
        self.parts = [(int(pivots[a]), a, b) for a, b in zip(cuts, cuts[1:])]

    def best(self, query_id: int, query: np.ndarray, centres: np.ndarray, floor: float, k: int) -> list[tuple[int, int]]:
        """The ``k`` highest scores of at least ``floor`` as (score, id), ties to smaller ids."""
        found: list[tuple[int, int]] = []
        point = query.astype(self.kind)

        def look(since: int, until: int) -> None:
            nonlocal found, floor
            if since >= until:
                return
            scores, ids = self.vectors[since:until] @ point, self.ids[since:until]
            good = (scores >= floor) & (ids != query_id)
            scores, ids = scores[good], ids[good]
            order = np.lexsort((ids, -scores))[:k]
            found = sorted([*found, *zip(scores[order].astype(np.int64).tolist(), ids[order].tolist(), strict=True)], key=lambda f: (-f[0], f[1]))[:k]
            if len(found) == k:
                floor = max(floor, found[-1][0])

        for pivot, first, last in sorted(self.parts, key=lambda part: centres[part[0]]):
            centre = centres[pivot]
            low = high = first + int(np.searchsorted(self.distance[first:last], centre))
            step = STEP
            while first < low or high < last:
                reach = self.rings.reach(query, floor) if np.isfinite(floor) else np.inf
                inner = first + int(np.searchsorted(self.distance[first:last], centre - reach))
                outer = first + int(np.searchsorted(self.distance[first:last], centre + reach, "right"))
                if low <= inner and high >= outer:
                    break
                since, until = max(inner, low - step, first), min(outer, high + step, last)
                look(since, low)
                look(high, until)
                low, high, step = min(low, since), max(high, until), 4 * step
        return found


def visit(asked: DataFrame, index: DataFrame, shared: Broadcast, k: int) -> DataFrame:
    """Search the shards that queries are routed to; the best ``k`` of every shard as rows of ``ANSWER``.

    A shard with very many queries is searched by several tasks, each with a part of them.
    """
    asked = settled(asked)
    parts = asked.groupBy("shard").agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("query_id"), F.col("parts")).cast("int").alias("part")
    dealt = asked.join(parts, "shard").select("shard", part, "query_id", "query", "floor")
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    held = index.join(parts, "shard").select("shard", every, "vec_id", "vector", "pivot", "distance")

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        answers: list[tuple[int, int, int]] = []
        if queries.num_rows and vectors.num_rows:
            rings: Rings = shared.value
            shard, own = Search(vectors, rings), matrix(queries["query"], rings.width)
            for query_id, query, centres, floor in zip(queries["query_id"].to_pylist(), own, rings.of_queries(own), queries["floor"].to_pylist(), strict=True):
                answers += [(query_id, vec_id, score) for score, vec_id in shard.best(query_id, query, centres, floor, k)]
        columns = list(zip(*answers, strict=True)) or [(), (), ()]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return dealt.groupBy("shard", "part").cogroup(held.groupBy("shard", "part")).applyInArrow(search, ANSWER)


def highest(answers: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query the ``k`` vectors with the highest inner product: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``vector``, whole numbers whose inner
    products fit 64 bits. A query never finds its own id. Ties go to the smaller
    id, and a query with fewer than ``k`` others gets all. A shorter vector
    counts as if zeros followed. Null vectors and rows without an id take no
    part; a query id that is repeated is asked once, with its smallest vector.
    """
    usable = "vec_id is not null and vector is not null"
    index, rings = build_index(settled(vectors.where(usable).select("vec_id", "vector")))
    shared = vectors.sparkSession.sparkContext.broadcast(rings)
    asked = settled(queries.where(usable).groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("query")))
    near = settled(highest(visit(route(asked.withColumn("floor", F.lit(float("-inf"))), shared, home=True), index, shared, k), k))
    floors = near.where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("floor"))
    known = asked.join(floors, "query_id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
    far = visit(route(known, shared, home=False), index, shared, k)
    return highest(near.select("query_id", "vec_id", "score").union(far), k).select("query_id", "rank", "vec_id", "score")

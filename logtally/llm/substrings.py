"""Duplicate passages by relative Lempel-Ziv parsing.

Documents are ordered by id and cut into reference blocks. A block is indexed by
its seeds, the hashes of all windows of ``width`` words, each with its place.
Every document is factored against the index of every earlier block and the
earlier documents of its own: from the first seed that is found, a factor grows
as long as the next seed is found next to it in the same source. Where a source
ends, the next factor starts one word after the last seed, so that the two
overlap and no sequence across their boundary is missed. The words of a factor
are then compared with those of its source, and only equal ones count.

The work takes four steps, each one task for a block or a part of the index:

1. ``index``: a block sends each distinct seed once, to the part of the index
   that holds its range of hashes. Seeds that the block repeats become factors
   within the block.
2. ``nearest_sources``: the index gives each seed the nearest earlier block that
   has it. A block is thus asked for a seed by one other block only, however
   often a passage occurs.
3. ``factor`` and ``confirm``: a block joins its seeds to factors and sends
   their words to the sources, which compare them.
4. ``without_factors``: a block leaves out the words that factors cover.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, pairwise
from operator import eq

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.common import WordHashes, covered, spans_of, utf8, window_hashes

WIDTH = 13  # words that make a seed, and the shortest factor that counts
BLOCK_BYTES = 8 << 20  # text in a reference block; raise it with the memory of a task
PICKS = 50  # ids sampled for each block to find where blocks begin

INDEX = "block int, part int, seeds binary, places binary, factors binary"
FACTORS = "block int, factors binary"
CLAIMS = "source int, block int, factors binary, text binary"
OUT = "doc_id bigint, n_words bigint, spans array<struct<since:bigint,until:bigint>>, text string"
OUT_ARROW = [pa.int64(), pa.int64(), pa.list_(pa.struct([("since", pa.int64()), ("until", pa.int64())])), pa.string()]


def packed(values: np.ndarray) -> bytes:
    """Values compressed byte plane by byte plane, as their high bytes are much alike."""
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def unpacked(data: list[bytes], kind: type) -> list[np.ndarray]:
    size = np.dtype(kind).itemsize
    planes = [np.frombuffer(zstandard.decompress(d), np.uint8).reshape(size, -1) for d in data]
    return [p.T.copy().view(kind).ravel() for p in planes]


def in_order(block: pa.Table) -> pa.Table:
    """The block's documents by id, those without one last, and equal ids by their text's hash."""
    return block.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])


def words_of(block: pa.Table) -> tuple[list[bytes], np.ndarray]:
    """The words of a block's documents one after another, and the places where documents begin and the last one ends."""
    words, edges = [], [0]
    for text in texts_of(block):
        words += text.split()
        edges.append(len(words))
    return words, np.array(edges)


def texts_of(block: pa.Table) -> Iterator[bytes]:
    for chunk in block.column("text").chunks:
        yield from utf8(chunk)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of runs that begin at ``starts``."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def joined(factors: np.ndarray) -> np.ndarray:
    """Factors (place, source block, place in the source, seeds), with those that continue each other made one."""
    factors = factors[np.argsort(factors[:, 0], kind="stable")]
    place, source, source_place, n = factors.T
    goes_on = (place[1:] == place[:-1] + n[:-1]) & (source[1:] == source[:-1]) & (source_place[1:] == source_place[:-1] + n[:-1])
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(factors)), bool), ~goes_on]))
    out = factors[first]
    out[:, 3] = np.add.reduceat(n, first) if len(first) else 0
    return out


def factors_in(rows: pa.Table) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int32), *unpacked(rows.column("factors").to_pylist(), np.int32)]).reshape(-1, 4)


def as_factors(*columns: np.ndarray | int) -> np.ndarray:
    return np.stack(np.broadcast_arrays(*columns), axis=1).astype(np.int32)


def index(block: pa.Table, width: int, edges: np.ndarray) -> pa.Table:
    """A block's distinct seeds for each part of the index, and a row with the factors whose source is the block itself."""
    number = block.column("block")[0].as_py()
    words, begins = words_of(in_order(block))
    places = np.arange(len(words))
    places = places[places + width <= np.repeat(begins[1:], np.diff(begins))]
    seeds = window_hashes(WordHashes().of(words), width)[places]
    distinct, first, which = np.unique(seeds, return_index=True, return_inverse=True)
    source = places[first][which]
    repeats = source != places
    own = joined(as_factors(places[repeats], number, source[repeats], 1))

    cuts = np.searchsorted(distinct, edges)
    parts = zip(np.split(distinct, cuts), np.split(places[first].astype(np.int32), cuts), strict=True)
    # Seeds are in order, so the steps between them are smaller numbers.
    sent = [(number, part, packed(np.diff(s, prepend=np.uint64(0))), packed(p), None) for part, (s, p) in enumerate(parts) if len(s)]
    if len(own):
        sent.append((number, number % (len(edges) + 1), None, None, packed(own.ravel())))
    kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    columns = zip(*sent, strict=True) if sent else [()] * len(kinds)
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["block", "part", "seeds", "places", "factors"])


def nearest_sources(rows: pa.Table, n_sources: int) -> pa.Table:
    """For one part of the index, each seed that an earlier block has, as a factor with the nearest such block.

    Blocks from ``n_sources`` on are no source for others.
    """
    own = [(r["block"], r["factors"]) for r in rows.select(["block", "factors"]).to_pylist() if r["factors"]]
    rows = rows.filter(rows.column("seeds").is_valid()).sort_by("block")
    blocks = rows.column("block").to_numpy()
    sent = [np.cumsum(steps, dtype=np.uint64) for steps in unpacked(rows.column("seeds").to_pylist(), np.uint64)]
    row = np.repeat(np.arange(len(sent)), np.array([len(s) for s in sent], np.int64))
    seeds = np.concatenate([np.empty(0, np.uint64), *sent])
    places = np.concatenate([np.empty(0, np.int32), *unpacked(rows.column("places").to_pylist(), np.int32)])
    order = np.argsort(seeds, kind="stable")
    seeds, places, row = seeds[order], places[order], row[order]
    at = np.arange(len(seeds))
    source = np.maximum.accumulate(np.where(blocks[row] < n_sources, at, -1))
    source = np.concatenate([np.full(min(1, len(at)), -1), source[:-1]])
    found = np.flatnonzero((source >= 0) & (seeds[source] == seeds))
    found = found[np.argsort(row[found], kind="stable")]
    factors = as_factors(places[found], blocks[row[source[found]]], places[source[found]], 1)
    ends = np.searchsorted(row[found], np.arange(1, len(blocks)))
    found_rows = zip(blocks.tolist(), np.split(factors, ends), strict=True) if len(blocks) else ()
    return factor_rows(own + [(b, packed(f.ravel())) for b, f in found_rows if len(f)])


def factor_rows(rows: list[tuple[int, bytes]]) -> pa.Table:
    return pa.table({"block": pa.array([b for b, _ in rows], pa.int32()), "factors": pa.array([f for _, f in rows], pa.binary())})


def passages(words: list[bytes], places: np.ndarray, n: np.ndarray, width: int) -> list[bytes]:
    """The words of several factors, one after another."""
    return [word for at, seeds in zip(places.tolist(), n.tolist(), strict=True) for word in words[at : at + seeds + width - 1]]


def equal_parts(factors: np.ndarray, own: list[bytes], theirs: list[bytes], width: int) -> np.ndarray:
    """The factors without the seeds whose words differ between the document and the source."""
    if own == theirs:
        return factors
    same = np.concatenate([[0], np.cumsum(np.fromiter(map(eq, own, theirs), np.int64, len(own)))])
    place, source, source_place, n = factors.astype(np.int64).T
    lengths = n + width - 1
    seeds = spread(np.cumsum(lengths) - lengths, n)
    equal = same[seeds + width] - same[seeds] == width
    return joined(as_factors(spread(place, n), np.repeat(source, n), spread(source_place, n), 1)[equal])


def factor(block: pa.Table, found: pa.Table, width: int) -> pa.Table:
    """Join a block's found seeds to factors; one row for each source, with the words that it has to compare.

    Factors whose source is the block itself are compared here and carry no words.
    """
    words, _ = words_of(in_order(block))
    number = block.column("block")[0].as_py()
    factors = joined(factors_in(found))
    factors = factors[np.argsort(factors[:, 1], kind="stable")]
    sources, first = np.unique(factors[:, 1], return_index=True)
    rows = []
    for source, group in zip(sources.tolist(), np.split(factors, first)[1:], strict=True):
        own = passages(words, group[:, 0], group[:, 3], width)
        if source == number:
            group = equal_parts(group, own, passages(words, group[:, 2], group[:, 3], width), width)
        rows.append((source, number, packed(group.ravel()), None if source == number else b" ".join(own)))
    kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary()]
    columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["source", "block", "factors", "text"])


def confirm(block: pa.Table, claims: pa.Table, width: int) -> pa.Table:
    """Compare the words of other blocks' factors with those of this block, their source."""
    words, _ = words_of(in_order(block))
    out = []
    for number, data, text in zip(*(claims.column(c).to_pylist() for c in ("block", "factors", "text")), strict=True):
        if text is not None:
            factors = unpacked([data], np.int32)[0].reshape(-1, 4)
            data = packed(equal_parts(factors, text.split(), passages(words, factors[:, 2], factors[:, 3], width), width).ravel())
        out.append((number, data))
    return factor_rows(out)


def without_factors(block: pa.Table, confirmed: pa.Table, width: int) -> pa.Table:
    """Leave out the words of a block's documents that confirmed factors cover."""
    block = in_order(block)
    words, begins = words_of(block)
    factors = factors_in(confirmed)
    inside = factors[:, 1] == block.column("block")[0].as_py() if len(block) else np.zeros(0, bool)
    found = np.zeros(len(words), bool)
    found[spread(factors[~inside, 0], factors[~inside, 3])] = True
    # Documents that share an id, or have none, are no source for each other. There, a repeated seed fares as the first one does.
    ids = block.column("doc_id").to_pylist()
    rank = np.cumsum([0, *(a != b for a, b in pairwise(ids))])[: len(ids)]
    rank = np.repeat(rank, np.diff(begins))
    place, source = (spread(factors[inside, c], factors[inside, 3]) for c in (0, 2))
    found[place] = (rank[source] < rank[place]) | found[source]
    gone = covered(found[: max(0, len(words) - width + 1)], width, len(words))

    rows = []
    for doc_id, (since, until) in zip(ids, pairwise(begins.tolist()), strict=True):
        own, left_out = words[since:until], gone[since:until]
        spans = [{"since": a, "until": b} for a, b in spans_of(left_out)] if left_out.any() else []
        kept = b" ".join(compress(own, ~left_out) if spans else own)
        rows.append((doc_id, len(own), spans, kept.decode()))
    columns = zip(*rows, strict=True) if rows else [()] * len(OUT_ARROW)
    return pa.table([pa.array(column, kind) for column, kind in zip(columns, OUT_ARROW, strict=True)], ["doc_id", "n_words", "spans", "text"])


def block_starts(docs: DataFrame, n_blocks: int, block_bytes: int) -> list[int]:
    """Ids at which to begin a new block so that blocks hold nearly equal bytes of text."""
    if n_blocks < 2:
        return []
    # An id is picked once for every so many bytes of its text, and by chance for the rest.
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / (1 << 20)
    picks = F.floor(F.octet_length("text") * PICKS / block_bytes + chance).cast("int")
    picked = docs.where(F.col("doc_id").isNotNull()).select("doc_id", picks.alias("picks")).where("picks > 0")
    ids = picked.select(F.explode(F.array_repeat("doc_id", F.col("picks"))).alias("doc_id"))
    cuts = [i / n_blocks for i in range(1, n_blocks)]
    return sorted(set(ids.agg(F.percentile_approx("doc_id", cuts, 100 * n_blocks)).first()[0] or []))


def block_of(doc_id: str, starts: list[int]) -> Column:
    """Number of the block that an id falls into."""

    def run(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(starts, ids.fill_null(0).to_numpy(zero_copy_only=False), "right").astype(np.int32))

    return F.arrow_udf(run, "int")(F.col(doc_id))


def remove_repeats(docs: DataFrame, width: int = WIDTH, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Remove passages of ``width`` words or more that a document with a smaller id has too.

    Takes ``doc_id`` and ``text`` and returns, for each row, ``doc_id``,
    ``n_words``, the removed ``spans`` of words and the ``text`` of the words
    that are left, joined by single spaces. Words stand between ASCII white
    space. Sources count as they were before any removal. A null text has no
    words. Documents without an id come after all others; rows that share an
    id don't take words from each other. All rows of one id share a block;
    those without an id are dealt to blocks by their text.

    No word is removed unless its passage was compared word by word. If two
    passages have the same 64-bit seed, a repeat of one of them may stay.
    """
    size = F.octet_length("text")
    total, without_id = (n or 0 for n in docs.agg(F.sum(size), F.sum(F.when(F.col("doc_id").isNull(), size))).first())
    parts = max(1, -(-total // block_bytes))
    starts = block_starts(docs, -(-(total - without_id) // block_bytes), block_bytes)
    n_sources = len(starts) + 1
    last_blocks = n_sources + F.pmod(F.xxhash64("text"), F.lit(without_id // block_bytes + 1)).cast("int")
    block = F.when(F.col("doc_id").isNull(), last_blocks).otherwise(block_of("doc_id", starts))
    blocks = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"), block.alias("block"))
    edges = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)

    by_block = blocks.groupBy("block")
    seeds = by_block.applyInArrow(lambda own: index(own, width, edges), INDEX)
    found = seeds.groupBy("part").applyInArrow(lambda rows: nearest_sources(rows, n_sources), FACTORS)
    claims = by_block.cogroup(found.groupBy("block")).applyInArrow(lambda own, rows: factor(own, rows, width), CLAIMS)
    confirmed = by_block.cogroup(claims.groupBy("source")).applyInArrow(lambda own, rows: confirm(own, rows, width), FACTORS)
    return by_block.cogroup(confirmed.groupBy("block")).applyInArrow(lambda own, rows: without_factors(own, rows, width), OUT)

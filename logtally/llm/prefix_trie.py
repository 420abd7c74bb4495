"""The trie of conversation beginnings: which first turns are shared, by how many, and what sharing them saves.

Conversations are sorted by their path, the digests of their turns, and cut into
shards by splitter paths. Most nodes of the trie lie inside one shard and are
finished there. Only nodes on a path between two shards, the skeleton, have
members in several. As the paths are sorted, how many turns neighbouring edges
share tells which nodes those are; every task gets that skeleton and returns a
partial aggregate for each of its nodes, and these are then added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.common import settled
from logtally.llm.manifest import digest

TURN_BYTES = 16  # of a turn's digest in a path
SHARD_BYTES = 4 << 20  # of paths in a shard
PIECE_IDS = 50_000  # ids in a piece of a list that is hashed in order

COUNTS = "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
NODE = f"conv_id bigint, depth bigint, parent_conv_id bigint, {COUNTS}, ends_sha256 string"
FOUND = f"start int, parent_start int, shard int, tokens bigint, pieces array<string>, {NODE}"


def turn_key(role: Column, text: Column) -> Column:
    """What the trie needs of a turn: a digest of role and text and the text's length in characters. Nulls count as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return F.struct(F.substring(digest(role, text), 1, 2 * TURN_BYTES).alias("digest"), F.char_length(text).cast("long").alias("tokens"))


def conversations(rows: DataFrame) -> DataFrame:
    """(``conv_id``, ``turns``) from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are in order of ``turn``, a null one first and equal ones by digest.
    Rows without a conversation id belong to no conversation.
    """
    turn = F.struct("turn", turn_key(F.col("role"), F.col("text")).alias("key"))
    found = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return found.select("conv_id", "turns.key").withColumnRenamed("key", "turns")


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of turns with which both paths begin."""
    most = min(len(a), len(b))
    if a[:most] == b[:most]:
        return most // TURN_BYTES
    low, high = 0, most // TURN_BYTES - 1  # the first turns that differ lie in between
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[: middle * TURN_BYTES] == b[: middle * TURN_BYTES] else (low, middle - 1)
    return low


def skeleton(shards: Iterator[tuple[int, bytes, bytes]]) -> dict[int, tuple[list[int], list[int]]]:
    """For each shard (number, first and last path), the nodes it shares with the shard before and the one after.

    A node is named by its depth, the position in the list, and the first shard
    that has members of it.
    """
    found, open_nodes, before = {}, [], None
    for shard, first, last in shards:
        if before is not None:
            number, own_first, own_last = before
            both = shared_turns(own_last, first)
            left = open_nodes
            through = min(both, shared_turns(own_first, own_last))  # these reach over the whole shard
            open_nodes = left[: through + 1] + [number] * (both + 1 - len(left[: through + 1]))
            found[number] = (left, open_nodes)
        before = (shard, first, last)
    if before is not None:
        found[before[0]] = (open_nodes, [])
    return found


def hashed(pieces: list[str]) -> str:
    return hashlib.sha256(",".join(pieces).encode()).hexdigest()


def shard_nodes(shard: int, rows: Iterator[tuple[bytes, list[int], int]], left: list[int], right: list[int]) -> Iterator[tuple]:
    """The trie nodes of sorted paths as rows of ``FOUND``: finished ones, and what this shard adds to shared ones."""
    depth, parent, tokens, least, n, ends = [], [], [], [], [], []
    branch, path = [], None  # the nodes from the root to the last path's end
    for own, lengths, conv_id in rows:
        same = -1 if path is None else shared_turns(path, own)
        del branch[same + 1 :]
        for d in range(same + 1, len(own) // TURN_BYTES + 1):
            depth.append(d)
            parent.append(branch[-1] if branch else -1)
            tokens.append(lengths[d - 1] if d else 0)
            least.append(conv_id)
            n.append(0)
            ends.append([])
            branch.append(len(depth) - 1)
        end = branch[-1]
        ends[end].append(conv_id)
        n[end] += 1
        least[end] = min(least[end], conv_id)
        path = own

    start: list[int | None] = [None] * len(depth)
    for d, since in enumerate(left):  # the first path's nodes were made first
        start[d] = since
    for node, since in zip(branch, right):
        start[node] = since
    children, leaves, saved = [0] * len(depth), [0] * len(depth), [0] * len(depth)
    for node in range(len(depth) - 1, -1, -1):
        if start[node] is None:
            leaves[node] += not children[node]
            saved[node] += (n[node] - 1) * tokens[node]
        up = parent[node]
        if up >= 0:
            n[up] += n[node]
            least[up] = min(least[up], least[node])
            children[up] += start[node] in (None, shard)  # a shared node is a child once
            if start[node] is None:  # what shared nodes save is known when all shards are added up
                leaves[up] += leaves[node]
                saved[up] += saved[node]
    for node, since in enumerate(start):
        up, ids = parent[node], ends[node]
        above = (start[up], None if start[up] is not None else least[up]) if up >= 0 else (None, None)
        pieces = [",".join(map(str, ids[i : i + PIECE_IDS])) for i in range(0, len(ids), PIECE_IDS)]
        own = (since, above[0], shard, tokens[node], None if since is None else pieces)
        yield (*own, least[node], depth[node], above[1], n[node], children[node], leaves[node], saved[node], hashed(pieces) if since is None else None)


def finished(partial: DataFrame) -> DataFrame:
    """The skeleton's nodes with their counts complete, as ``start`` and the columns of ``NODE`` but the last.

    ``partial`` has one row for each node of the skeleton, at most one for each
    depth between two neighbouring shards. A subtree's sums are carried up on
    the driver, which has made the skeleton.
    """
    nodes = {(row["start"], row["depth"]): row.asDict() for row in partial.toLocalIterator()}
    for key in sorted(nodes, key=lambda k: -k[1]):
        node = nodes[key]
        node["n_leaves"] += not node["n_children"]
        node["saved_tokens"] += (node["n_convs"] - 1) * node["tokens"]
        if up := nodes.get((node["parent_start"], node["depth"] - 1)):
            node["parent_conv_id"] = up["conv_id"]
            up["n_leaves"] += node["n_leaves"]
            up["saved_tokens"] += node["saved_tokens"]
    columns = ["start", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    rows = [tuple(node.get(c) for c in columns) for node in nodes.values()]
    return partial.sparkSession.createDataFrame(rows, f"start int, conv_id bigint, depth bigint, parent_conv_id bigint, {COUNTS}")


def hash_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each (``start``, ``depth``) over its pieces, which come in order."""
    key, running, rows = None, None, []
    for batch in batches:
        for start, depth, piece in zip(*(batch.column(c).to_pylist() for c in ("start", "depth", "piece")), strict=True):
            if key == (start, depth):
                running.update(b",")
            else:
                rows += [(*key, running.hexdigest())] if key else []
                key, running = (start, depth), hashlib.sha256()
            running.update(piece.encode())
    rows += [(*key, running.hexdigest())] if key else []
    columns = list(zip(*rows, strict=True)) or [(), (), ()]
    yield pa.record_batch([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())], ["start", "depth", "ends_sha256"])


def prefix_trie(convs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Every distinct beginning of the conversations ``convs`` (``conv_id``, ``turns``, see :func:`turn_key`).

    A node stands for a sequence of first turns, the root for none. It is named
    by its smallest member and its ``depth``. ``saved_tokens`` is what sharing
    all beginnings in its subtree saves, ``ends_sha256`` the digest of the ids
    of the members that end there. Conversations without turns end at the root;
    an empty table gives no nodes. A conversation's path is one value, so a task
    must be able to hold the longest conversation's digests.
    """
    path, lengths = F.unhex(F.array_join("turns.digest", "")), F.col("turns.tokens")
    paths = settled(convs.select(path.alias("path"), lengths.alias("lengths"), "conv_id"))
    size = paths.agg(F.sum(F.octet_length("path") + TURN_BYTES)).first()[0] or 0
    ranges = paths.repartitionByRange(-(-size // shard_bytes) or 1, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    shards = settled(ranges.withColumn("shard", F.spark_partition_id()))
    edges = shards.groupBy("shard").agg(F.min("path"), F.max("path")).orderBy("shard")
    shared = convs.sparkSession.sparkContext.broadcast(skeleton((s, bytes(a), bytes(b)) for s, a, b in edges.toLocalIterator()))

    def trie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = None

        def rows(batch: pa.RecordBatch | None) -> Iterator[tuple[bytes, list[int], int]]:
            while batch is not None:
                yield from zip(*(batch.column(c).to_pylist() for c in ("path", "lengths", "conv_id")), strict=True)
                batch = next(batches, None)

        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        number, found = first.column("shard")[0].as_py(), []
        for node in shard_nodes(number, rows(first), *shared.value[number]):
            found.append(node)
            if len(found) == 10_000:
                yield as_batch(found)
                found = []
        yield as_batch(found)

    def as_batch(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found, strict=True)) or [()] * len(names)
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    names = [part.split()[0] for part in FOUND.split(", ")]
    of_type = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string(), "array<string>": pa.list_(pa.string())}
    types = [of_type[part.split()[1]] for part in FOUND.split(", ")]

    nodes = settled(shards.mapInArrow(trie, FOUND))
    parts = nodes.where("start is not null")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    bones = finished(parts.groupBy("start", "depth").agg(F.min("conv_id").alias("conv_id"), F.min("parent_start").alias("parent_start"), F.max("tokens").alias("tokens"), *sums))
    pieces = parts.select("start", "depth", "shard", F.posexplode("pieces").alias("at", "piece")).repartition("start", "depth")
    ends = pieces.sortWithinPartitions("start", "depth", "shard", "at").mapInArrow(hash_in_order, "start int, depth bigint, ends_sha256 string")
    complete = bones.join(ends, ["start", "depth"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(hashed([]))))

    columns = [part.split()[0] for part in NODE.split(", ")]
    above = F.broadcast(bones.select(F.col("start").alias("parent_start"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("shared_parent")))
    inside = nodes.where("start is null").join(above, ["parent_start", "depth"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "shared_parent"))
    return inside.select(*columns).union(complete.select(*columns))

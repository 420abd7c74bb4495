"""Merkle manifest of a dataset: one digest for everything, and a proof for every record.

Every record is a leaf. Leaves stand by id inside their group, runs of
``ARITY`` neighbours are hashed into their parent until one node is left, and
the groups' last nodes form a tree of their own in the same way.

Where a leaf stands is found without sorting records. The ids of each group are
merged into a bitmap, kept as its non-empty 64-bit words. Popcount directories
above the words say how many ids come before a word, so a record's position is a
look-up and a count of bits. A level is then reduced by key: each run collects
its nodes in an array with a slot for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.common import settled

ARITY = 16  # nodes in a run
DIRECTORY_BITS = 16  # bits of an id that one directory level covers: at most 65,536 entries are counted together
PLACE = "struct<subroot:string,root:string,path:array<struct<left:string,right:string>>>"


def digest(*values: Column) -> Column:
    """Lower-case SHA-256 of the values, each with its length in UTF-8 bytes before it, a null as ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def positions(rows: DataFrame) -> DataFrame:
    """``rows`` (``group``, ``id`` and others) with ``node``, the number of smaller ids in the group, and ``n``, its number of ids."""
    # With the sign bit turned over, an unsigned shift keeps the order of negative ids too.
    word = F.shiftrightunsigned(F.col("id").bitwiseXOR(F.lit(-(1 << 63))), 6)
    rows = rows.withColumn("word", word)
    bits = rows.groupBy("group", "word").agg(F.bit_or(F.expr("shiftleft(1L, cast(id & 63 as int))")).alias("bits"))
    level = bits.select("group", F.col("word").alias("entry"), "bits", F.bit_count("bits").cast("long").alias("n"))
    levels = []
    while not levels or not level.groupBy("group").count().where("count > 1").isEmpty():
        earlier = Window.partitionBy("group", "above").orderBy("entry").rowsBetween(Window.unboundedPreceding, -1)
        level = level.withColumn("above", F.shiftrightunsigned("entry", DIRECTORY_BITS))
        levels.append(settled(level.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))))
        level = levels[-1].groupBy("group", F.col("above").alias("entry")).agg(F.sum("n").alias("n"))
    known = level.select("group", F.col("entry").alias("above"), F.lit(0).cast("long").alias("offset"), F.col("n").alias("total"))
    for level in reversed(levels):
        found = level.drop("n").join(known, ["group", "above"]).withColumn("offset", F.col("offset") + F.col("before"))
        known = found.select("group", F.col("entry").alias("above"), "offset", "total", *[c for c in ("bits",) if c in level.columns])
    words = known.withColumnsRenamed({"above": "word", "total": "n"})
    smaller = F.expr("bit_count(bits & ~shiftleft(-1L, cast(id & 63 as int)))")
    return rows.join(words, ["group", "word"]).withColumn("node", F.col("offset") + smaller).drop("word", "bits", "offset")


def reduce_levels(nodes: DataFrame) -> tuple[list[DataFrame], list[DataFrame]]:
    """Hash ``nodes`` (``group``, ``node``, ``digest`` and the group's number of nodes ``n``) up to one node a group.

    Returns the runs of every level, and for every level the groups of which
    one node is left there. Nodes that share a number count as the one with the
    smallest digest.
    """
    runs, tops = [], []
    while True:
        tops.append(nodes.where("n = 1").groupBy("group").agg(F.min("digest").alias("digest")))
        nodes = nodes.where("n > 1")
        if nodes.isEmpty():
            return runs, tops
        slot = F.col("node") % ARITY
        slots = [F.min(F.when(slot == i, F.col("digest"))) for i in range(ARITY)]
        run, n = F.expr(f"node div {ARITY}").alias("run"), F.ceil(F.col("n") / ARITY).alias("n")
        runs.append(settled(nodes.groupBy("group", run, n).agg(F.array_compact(F.array(*slots)).alias("slots"))))
        nodes = runs[-1].select("group", F.col("run").alias("node"), F.sha2(F.array_join("slots", ""), 256).alias("digest"), "n")


def below(place: Column, slots: Column, slot: Column) -> Column:
    """The place of a run's node, given the ``place`` of the run."""
    left = F.array_join(F.slice(slots, F.lit(1), slot.cast("int")), "")
    right = F.array_join(F.slice(slots, slot.cast("int") + 2, F.lit(ARITY)), "")
    path = F.concat(F.array(F.struct(left.alias("left"), right.alias("right"))), place["path"])
    return F.struct(place["subroot"].alias("subroot"), place["root"].alias("root"), path.alias("path"))


def places_of_runs(runs: list[DataFrame], tops: list[DataFrame], places: DataFrame) -> DataFrame:
    """The lowest runs with their ``place``; ``places`` (``group``, ``place``) holds those of the groups' last nodes."""
    above = None
    for level in range(len(runs) - 1, -1, -1):
        last = tops[level + 1].join(places, "group").select("group", F.lit(0).cast("long").alias("run"), "place")
        placed = runs[level].join(last if above is None else above.union(last), ["group", "run"])
        each = placed.select("group", "run", "place", "slots", F.posexplode("slots").alias("slot", "digest"))
        above = each.select("group", (F.col("run") * ARITY + F.col("slot")).alias("run"), below(F.col("place"), F.col("slots"), F.col("slot")).alias("place"))
    return placed.select("group", "run", "slots", "place")


def numbered(groups: DataFrame) -> DataFrame:
    """``groups`` with ``node``, their number in the order of ``group``, and ``n``, how many there are."""
    ranges = settled(groups.repartitionByRange("group").withColumn("range", F.spark_partition_id()))
    sizes = ranges.groupBy("range").count()
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    own = F.row_number().over(Window.partitionBy("range").orderBy("group")) - 1
    return ranges.join(offsets, "range").select("group", "digest", (F.col("offset") + own).alias("node"), F.lit(ranges.count()).cast("long").alias("n"))


def with_places(records: DataFrame, group: str, record_id: str, leaf: str) -> DataFrame:
    """``records`` with a struct column ``place``: the digests of the group's tree (``subroot``) and of all (``root``), and the ``path`` between leaf and root.

    Groups stand in the order of their UTF-8 bytes, a null one first. Rows that
    share a group and an id are one leaf, the one with the smallest digest; a
    different row has its place but doesn't prove. Rows without an id are not
    in the tree and have no place. A column named ``place`` is replaced. An
    empty table gives an empty one.
    """
    kept = [c for c in records.columns if c.lower() != "place"]
    columns = [F.col(f"`{c.replace('`', '``')}`") for c in kept]
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = settled(records.select(F.struct(*columns).alias("row"), name.alias("group"), F.col(record_id).cast("long").alias("id"), F.col(leaf).alias("digest")))
    leaves = settled(positions(rows.where("id is not null")))
    runs, tops = reduce_levels(leaves)

    last = tops[0]
    for top in tops[1:]:
        last = last.union(top)
    subroots = numbered(last)
    root_runs, root_tops = reduce_levels(subroots.select(F.lit("").alias("group"), "node", "digest", "n", F.col("group").alias("of")))
    root = F.col("digest").alias("root")
    top = root_tops[-1].select("group", F.struct(F.lit("").alias("subroot"), root, F.array().cast("array<struct<left:string,right:string>>").alias("path")).alias("place"))
    groups = subroots.select("group", "digest", "node", F.lit("").alias("all"))
    if root_runs:
        above = places_of_runs(root_runs, root_tops, top).withColumnsRenamed({"group": "all", "place": "above"})
        found = groups.withColumn("run", F.expr(f"node div {ARITY}")).join(above, ["all", "run"])
        place = below(F.col("above"), F.col("slots"), F.col("node") % ARITY)
    else:
        found, place = groups.join(top.withColumnsRenamed({"group": "all", "place": "above"}), "all"), F.col("above")
    places = settled(found.select("group", place.withField("subroot", F.col("digest")).alias("place")))

    alone = leaves.where("n = 1").join(places, "group").select("row", "place")
    nowhere = rows.where("id is null").select("row", F.lit(None).cast(PLACE).alias("place"))
    placed = alone.union(nowhere)
    if runs:
        many = leaves.where("n > 1").withColumn("run", F.expr(f"node div {ARITY}")).join(places_of_runs(runs, tops, places), ["group", "run"])
        placed = placed.union(many.select("row", below(F.col("place"), F.col("slots"), F.col("node") % ARITY).alias("place")))
    return placed.select("row.*", "place")


def proof(place: Column) -> Column:
    """SHA-256 of all digests that a leaf needs to reach the root, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(place["path"], lambda step: F.concat(step["left"], step["right"])), ""), 256)


def folded(leaf: Column, place: Column) -> Column:
    """The root that follows from a leaf and its path. It is ``place.root`` only if the leaf is what the manifest was made of."""
    return F.aggregate(place["path"], leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))

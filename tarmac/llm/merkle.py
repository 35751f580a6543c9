"""A manifest of a dataset as hash trees, with a proof for every row.

The rows of a group (a language, say) are the leaves of a tree in order of their
id.  Every run of ``fanout`` nodes is hashed into one node of the next level until
one is left.  The groups' trees are the leaves of one more tree, whose top is the
hash of the dataset.  A row's proof lists the nodes beside its path to the top, so
a single row can be checked without the others.

The tree is built by a butterfly exchange.  A block of neighbouring leaves, small
enough for one task, hashes its own subtree.  Then blocks swap subtree tops, first
with the blocks of their own run, next with those of the run above, and so on.
All blocks below a node compute it, each for itself.  So every block has seen the
siblings of all its ancestors when it reaches the top, and nothing has to be sent
down the tree again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import saved

FANOUT = 8
#: A block is a subtree of this many levels: 4096 leaves with the usual fanout.
BLOCK_LEVELS = 4
_STEPS = "array<struct<left:string,right:string>>"


def digest(*values: Column) -> Column:
    """SHA-256 of some values; each counts as its UTF-8 length, a colon and itself, null as ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The top hash that ``leaf`` leads to with the siblings in ``proof``."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _joined(nodes: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(nodes, start, length), "")


def _beside(nodes: Column, at: Column, fanout: int) -> Column:
    """The nodes left and right of the ``at``-th one (from 0) in its run."""
    first = at - at % fanout
    return F.struct(_joined(nodes, first + 1, at - first).alias("left"), _joined(nodes, at + 2, first + fanout - 1 - at).alias("right"))


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _levels(leaves: Column, whole: Column, fanout: int) -> Column:
    """The levels of a block's subtree from its leaves up.

    A block has ``BLOCK_LEVELS`` levels above its leaves, but one that is the
    ``whole`` tree ends with its single top.
    """
    def above(nodes: Column) -> Column:
        runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / fanout).cast("int"))
        return F.transform(runs, lambda r: F.sha2(_joined(nodes, r * fanout + 1, F.lit(fanout)), 256))

    def climb(levels: Column, _: Column) -> Column:
        nodes = F.element_at(levels, -1)
        return F.when(whole & (F.size(nodes) == 1), levels).otherwise(F.concat(levels, F.array(above(nodes))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(BLOCK_LEVELS)), F.array(leaves), climb)


def _numbered(rows: DataFrame) -> DataFrame:
    """Number the leaves of each group from 0 in ``at``, in order of (id, leaf), and count them in ``leaves``.

    The rows are sorted in ranges, so a group of any size is spread over tasks.
    """
    order = [F.col("group"), F.col("id"), F.col("leaf")]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = saved(ranged.withColumn("row", F.monotonically_increasing_id()).withColumn("range", F.shiftright("row", 33)), "leaves")
    group = Window.partitionBy("group")
    earlier = group.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("group", "range").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
              .select("group", "range", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(group).alias("leaves")))
    return rows.join(starts, ["group", "range"]).withColumn("at", F.col("row") + F.col("shift")).drop("row", "range", "shift")


def _partners(span: int, fanout: int) -> Column:
    """The blocks that a block serves when nodes cover ``span`` blocks each."""
    start, place, last = F.col("block") - F.col("block") % (span * fanout), F.col("block") % span, F.col("blocks") - 1

    def below(node: Column) -> Column:
        first = start + node * span
        return F.sequence(first + place, F.when(F.col("block") == last, first + span - 1).otherwise(first + place))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(fanout - 1)), below))


def _exchange(blocks: DataFrame, fanout: int) -> DataFrame:
    """Let the blocks of each group swap tops until each knows the group's: (group, block, top, path).

    ``blocks`` has (group, block, blocks, top), numbered from 0.  In each turn a
    block sends its node to the blocks of its run that have the same place below
    their own node.  The last block also serves those whose counterpart is missing
    because the tree ends earlier.
    """
    state = blocks.withColumn("path", F.array().cast(_STEPS))
    finished, span = None, 1
    while True:
        state = saved(state, "exchange")
        done = state.where(F.col("blocks") <= span).select("group", "block", "top", "path")
        finished = done if finished is None else finished.unionByName(done)
        state = state.where(F.col("blocks") > span)
        if state.isEmpty():
            return finished
        sent = state.select("group", "blocks", F.col("block").alias("sender"), "top", "path", F.explode(_partners(span, fanout)).alias("block")).where("block < blocks")
        node = F.struct(F.floor(F.col("sender") / span).alias("node"), "top")
        met = sent.groupBy("group", "blocks", "block").agg(
            F.array_sort(F.collect_list(node)).alias("nodes"), F.max(F.when(F.col("sender") == F.col("block"), F.col("path"))).alias("path"))
        tops = F.col("nodes.top")
        own = (F.floor(F.col("block") / span) % fanout).cast("int")
        state = met.select("group", "block", "blocks", F.sha2(F.array_join(tops, ""), 256).alias("top"),
                           F.concat("path", F.array(_beside(tops, own, fanout))).alias("path"))
        span *= fanout


def _blocks(rows: DataFrame, fanout: int) -> DataFrame:
    """Gather the leaves (group, id, leaf and others) in blocks: (group, block, blocks, rows)."""
    size = fanout**BLOCK_LEVELS
    keep = [c for c in rows.columns if c != "group"]
    placed = _numbered(rows).withColumns({"block": F.floor(F.col("at") / size), "blocks": F.ceil(F.col("leaves") / size)})
    return saved(placed.groupBy("group", "block", "blocks").agg(F.array_sort(F.collect_list(F.struct("at", *keep))).alias("rows")), "blocks")


def _tops(blocks: DataFrame, fanout: int) -> DataFrame:
    """What each block learns about the tree above it: (group, block, top, path)."""
    levels = _levels(F.col("rows.leaf"), F.col("blocks") == 1, fanout)
    return _exchange(blocks.select("group", "block", "blocks", F.element_at(levels, -1)[0].alias("top")), fanout)


def _proofs(blocks: DataFrame, tops: DataFrame, fanout: int) -> DataFrame:
    """One row per leaf with the ``proof`` made of its block's levels and the block's path."""
    fields = [f.name for f in blocks.schema["rows"].dataType.elementType if f.name != "at"]

    def proof(levels: Column, at: Column) -> Column:
        steps = [F.when(F.size(levels) > n + 1, _beside(F.get(levels, F.lit(n)), F.floor(at / fanout**n).cast("int"), fanout)) for n in range(BLOCK_LEVELS)]
        return F.concat(F.array_compact(F.array(*steps)), F.col("path"))

    def rows(levels: Column) -> Column:
        return F.transform("rows", lambda r, at: F.struct(*(r[f].alias(f) for f in fields), proof(levels, at).alias("proof")))

    levels = _levels(F.col("rows.leaf"), F.col("blocks") == 1, fanout)
    others = [c for c in tops.columns if c not in ("group", "block", "path")]
    return blocks.join(tops, ["group", "block"]).select("group", *others, F.inline(_bound(levels, rows)))


def manifest(docs: DataFrame, columns: Sequence[str], id: str = "doc_id", group: str = "lang", keep: Sequence[str] = (), fanout: int = FANOUT) -> DataFrame:
    """Hash ``columns`` of every row into a tree for each ``group``, and those into one.

    Returns one row per row of ``docs``: (``id``, leaf, subroot, root, proof) and the
    columns in ``keep``.  ``proof`` lists for each level the siblings ``left`` and
    ``right`` of the row's node, joined, up to the root: :func:`folded` turns a leaf
    and its proof into the root again.

    Rows without group are a group of their own, the first.  Rows with equal or
    missing ids are separate leaves, in order of their hash.  A group with one row
    has the row's leaf as its tree, and a table without rows has no manifest.
    """
    leaves = docs.select(F.struct(F.col(group).alias("name")).alias("group"), F.col(id).alias("id"), digest(*map(F.col, columns)).alias("leaf"),
                         F.struct(F.lit(0).alias("_"), *keep).alias("kept"))
    blocks = _blocks(saved(leaves, "digests"), fanout)
    tops = saved(_tops(blocks, fanout), "tops")
    groups = tops.groupBy("group").agg(F.first("top").alias("leaf"))
    forest = _blocks(groups.select(F.struct(F.lit(0).alias("name")).alias("group"), F.col("group").alias("id"), "leaf"), fanout)
    upper = _proofs(forest, _tops(forest, fanout), fanout).select(F.col("id").alias("group"), F.col("top").alias("root"), F.col("proof").alias("upper"))
    known = tops.join(upper, "group").select("group", "block", F.col("top").alias("subroot"), "root", F.concat("path", "upper").alias("path"))
    return _proofs(blocks, known, fanout).select(F.col("id").alias(id), "leaf", "subroot", "root", "proof", *(F.col(f"kept.`{c}`") for c in keep))

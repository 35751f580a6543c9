"""Mixing sources to target sizes along a curriculum.

A source's share of the training text changes over time by a schedule.  The
integral of the schedule is the text demanded so far; inverting it gives the
moment at which each document's turn comes, and sorting all sources by that
moment gives the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import saved

#: Each source's documents are numbered in this many parts, so that a source with most documents is no single group.
PARTS = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than space and control characters 9 to 13; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Each source's size and target (source, source_size, target, turn).

    Sources in order of their code points, null last, take ``weights`` in turn and
    divide ``share`` times all text by them.  A target stops at ``most`` times its
    source, and what is over goes to the others by weight until none is above.
    The level at which that ends is the largest of the levels reached when the
    sources are filled in order of their limit for each unit of weight.
    """
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("limit") / F.col("weight"), "turn").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy(F.col("limit") / F.col("weight"), "turn").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("turn", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
            .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.col("turn") % len(weights) + 1))
            .withColumn("limit", F.col("source_size") * float(most))
            .withColumn("left", share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
            .withColumn("level", F.max(F.col("left") / F.sum("weight").over(after)).over(everything))
            .select("source", "source_size", "turn", F.least("limit", F.col("level") * F.col("weight")).alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2,
                ramps: Sequence[tuple[float, float]] = ((0.5, 1.5), (1.0, 1.0), (1.5, 0.5)),
                id: str = "doc_id", text: str = "text", source: str = "source", keep: Sequence[str] = ()) -> DataFrame:
    """Decide how much of each document the training mix takes, and when.

    Returns one row per row of ``docs``, in order of the first turn: (``id``, size,
    source, source_size, target, taken, turns) and the columns in ``keep``.  Sizes are words.  ``turns`` lists
    the takes of the document: ``position`` (0 to 1) in the training and ``words``.
    A source is read in a fixed shuffled order, from the start again once it is
    used up, until its target is met; the document that meets it is taken in part.
    ``ramps`` are the sources' schedules in turn: the share at the start and at the
    end, as multiples of the mean, with a straight line between.

    A null text has size 0 and is not taken; documents without source are a source
    of their own.  Rows that repeat an id are separate documents.
    """
    order = F.xxhash64(F.col(id))
    sizes = saved(docs.select(F.col(id).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), order.alias("place"), *keep)
                  .withColumns({"key": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")), "part": F.pmod("place", F.lit(PARTS)).cast("int")}), "sizes")
    by_part = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("key", "part").agg(F.sum("size").alias("words")).withColumn("before", F.coalesce(F.sum("words").over(by_part), F.lit(0)))
    targets = source_targets(sizes, weights, share, most).withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    starts = parts.join(targets, "key").drop("words")

    inside = Window.partitionBy("key", "part").orderBy("place", "id", "size", *keep).rowsBetween(Window.unboundedPreceding, -1)
    placed = (sizes.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(starts, ["key", "part"])
              .withColumns({"start": F.col("before") + F.col("within"), "goal": F.round("target").cast("long")}))

    first, last = (F.element_at(F.array(*(F.lit(float(r[i])) for r in ramps)), F.col("turn") % len(ramps) + 1) for i in (0, 1))

    def take(again: Column) -> Column:
        at = F.col("start") + again * F.col("source_size")
        demand = at / F.col("goal") * (first + last) / 2
        moment = 2 * demand / (first + F.sqrt(first * first + 2 * (last - first) * demand))
        return F.struct(moment.alias("position"), F.least("size", F.col("goal") - at).alias("words"))

    turns = F.when(F.col("goal") > 0, F.filter(F.transform(F.sequence(F.lit(0), F.lit(most - 1)), take), lambda t: t["words"] > 0))
    return (placed.withColumn("turns", F.coalesce(turns, F.array().cast("array<struct<position:double,words:bigint>>")))
            .select(F.col("id").alias(id), "size", F.col("source").alias(source), "source_size", "target",
                    F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + t["words"]).alias("taken"), "turns", *keep)
            .orderBy(F.asc_nulls_last(F.get("turns", F.lit(0))["position"]), id))

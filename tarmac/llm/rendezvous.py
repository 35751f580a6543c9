"""Weighted shards by rendezvous hashing.

Every record draws one number for each shard from the hash of its key and the
shard's number, and goes to the shard with the best draw.  A heavier shard draws
better in proportion to its weight.  The draws of the old shards do not change
when a shard is added, so records only ever move into the new one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import saved

#: The records of a shard are numbered in this many parts, so that no shard is one group.
PARTS = 1024


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) of the record with ``key``.

    Keys are compared as text, so an id keeps its shard when its column becomes
    wider.  A null key is a key like any other.  A shard of weight 0 gets nothing.
    """
    shards = F.array(*(F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights) if w > 0))
    name = key.cast("string")

    def draw(s: Column) -> Column:
        chance = (F.shiftrightunsigned(F.xxhash64(name, s["shard"]), 11) + 1) / F.lit(float(1 << 53))
        return F.struct((-F.log(chance) / s["weight"]).alias("draw"), s["shard"].alias("shard"))

    return F.array_min(F.transform(shards, draw))["shard"]


def shard_records(docs: DataFrame, weights: Sequence[float], new_weight: float = 1.0, id: str = "doc_id", text: str = "text",
                  overhead: int = 8) -> DataFrame:
    """Place every document in a shard and number the documents of each shard from 0.

    Returns one row per row of ``docs``: (``id``, size, text_crc32, shard, slot,
    grown_shard).  ``size`` is the text's bytes in UTF-8 plus ``overhead`` for the
    record; ``grown_shard`` is the shard after one more of ``new_weight`` is added.
    A null text has no bytes.  Rows that repeat an id share its shard and have
    slots of their own.

    Only ids, sizes and checksums are shuffled.  Slots follow the hash of the row,
    so a rerun gives every row the same one.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    key = F.col(id)
    placed = docs.select(key.alias("id"), (F.octet_length(body) + F.lit(overhead)).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
                         shard_of(key, weights).alias("shard"), shard_of(key, [*weights, new_weight]).alias("grown_shard"))
    rows = saved(placed.withColumn("part", F.pmod(F.xxhash64("id", "size", "text_crc32"), F.lit(PARTS)).cast("int")), "shards")
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "part").count()
              .select("shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start")))
    inside = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "size", "text_crc32"))
    return (rows.withColumn("inside", inside).join(starts, ["shard", "part"])
            .select(F.col("id").alias(id), "size", "text_crc32", "shard", (F.col("start") + F.col("inside") - 1).alias("slot"), "grown_shard"))

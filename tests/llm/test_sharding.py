"""Shards by rendezvous hashing."""

from __future__ import annotations

import zlib
from collections import Counter

from pyspark.sql import functions as F

from tarmac.llm.rendezvous import shard_of, shard_records

SCHEMA = "doc_id long, text string, shard string, part int"


def _docs(spark):
    rows = [(i, "é" * (i % 7), "x", 1) for i in range(3000)]
    odd = [(None, "no id", None, None), (None, None, None, None), (5, "again", "x", 1), (5, "again", "x", 1), (9001, None, "x", 1), (9002, "z" * 200_000, "x", 1)]
    return rows + odd, spark.createDataFrame(rows + odd, SCHEMA)


def test_every_record_has_a_shard_and_a_slot(spark):
    rows, docs = _docs(spark)
    got = shard_records(docs, [1.0] * 6).collect()
    sizes = Counter((r[0], len((r[1] or "").encode()) + 8, zlib.crc32((r[1] or "").encode())) for r in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == sizes
    for shard in range(6):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    shards = {}
    assert all(shards.setdefault(r.doc_id, r.shard) == r.shard for r in got)
    again = shard_records(docs.repartition(7), [1.0] * 6).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))


def test_a_new_shard_takes_records_only_into_itself(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("").alias("text"))
    rows = shard_records(docs, [1.0] * 9).collect()
    moved = [r for r in rows if r.grown_shard != r.shard]
    assert {r.grown_shard for r in moved} == {9}
    assert 1700 < len(moved) < 2300


def test_shards_fill_by_weight(spark):
    keys = spark.range(20_000)
    found = {r.s: r.n for r in keys.groupBy(shard_of(F.col("id"), [3, 1, 0, 2]).alias("s")).agg(F.count("*").alias("n")).collect()}
    assert set(found) == {0, 1, 3}
    assert 9500 < found[0] < 10_500 and 3000 < found[1] < 3700 and 6200 < found[3] < 7100
    wider = keys.where(shard_of(F.col("id"), [1, 1]) != shard_of(F.col("id").cast("int"), [1, 1]))
    assert wider.isEmpty()


def test_no_records(spark):
    assert shard_records(spark.createDataFrame([], SCHEMA), [1.0, 1.0]).collect() == []

"""Inputs at their edges: re-cut files, unreadable stores, odd CSV lines and messages."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tarmac.functions import csv_fields
from tarmac.operators import distribution as ds
from tarmac.operators.messages import decode_with_reason
from tarmac.schema import CORE_NAMES, STORE_SCHEMA, TOPIC_SCHEMA
from tarmac.sources.csv_text import read_lines
from tarmac.sources.stores import KeyValueStore
from tarmac.sources.topic import FolderTopic
from tarmac.streaming.jobs import stream_ingest_messages


def test_lines_survive_other_file_splits(spark, tmp_path):
    for n in range(3):
        (tmp_path / f"f{n}.csv").write_text("".join(f"{n},{i}\n" for i in range(1, 20001)))
    lines = read_lines(spark, str(tmp_path))
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.minPartitionNum", "40")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        wrong = lines.where(F.split("line", ",")[1].cast("long") != F.col("line_no")).count()
        assert (lines.count(), wrong) == (60000, 0)
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
        spark.conf.set("spark.sql.files.openCostInBytes", before)


def test_unreadable_store_is_not_taken_for_an_empty_one(spark, tmp_path):
    path = str(tmp_path / "store")
    item = spark.sql("SELECT 't' table_name, 'k' item_key, 'S' key_type, '1' item_value, 'N' value_type, current_timestamp() updated_at")
    store = KeyValueStore(path)
    store.load(spark, item)
    bad = os.path.join(path, "versions", "part-99999-broken.parquet")
    with open(bad, "wb") as f:
        f.write(b"not a table")
    with pytest.raises(Exception):
        store.apply(spark, item.withColumn("item_key", F.lit("other")))
    os.remove(bad)
    assert [r.item_key for r in store.read(spark).collect()] == ["k"]
    assert store.read(spark).schema.names == STORE_SCHEMA.names


def test_half_a_write_leaves_the_store_as_it_was(spark, tmp_path):
    path = str(tmp_path / "store")
    items = spark.range(20).selectExpr("'t' table_name", "string(id) item_key", "'S' key_type", "'1' item_value", "'N' value_type", "current_timestamp() updated_at")
    store = KeyValueStore(path)
    store.load(spark, items)
    # What a run leaves that is stopped while it writes the next state.
    items.limit(3).write.parquet(os.path.join(path, "states", "stopped"))
    assert store.read(spark).count() == 20
    store.apply(spark, items.limit(1).withColumn("item_key", F.lit("new")))
    assert store.read(spark).count() == 21


@pytest.mark.parametrize("line, fields", [
    ('1,"' + "long, " * 20000 + '",3', 3),
    ('1,2,"Qua, X', 3),
    ('1,"a ""b"", c",', 3),
    ("", 1),
])
def test_csv_fields(spark, line, fields):
    frame = spark.createDataFrame([(line,)], "line string")
    assert len(frame.select(csv_fields(F.col("line"))).first()[0]) == fields


# A message made up for the test, and ways to spoil it.
GOOD = dict(DayOfWeek="1", FlightDate="2008-01-07", UniqueCarrier="XX", FlightNum="7", Origin="QAA", Dest="QBB", CRSDepTime="0900",
            DepTime="901.0", DepDelay="1.0", CRSArrTime="1000", ArrTime="1001.0", ArrDelay="1.0")


def _text(**changed: str) -> str:
    return "{" + ", ".join(f'"{k}": {v}' for k, v in ({k: f'"{v}"' for k, v in GOOD.items()} | changed).items()) + "}"


@pytest.mark.parametrize("value, reason", [
    (_text(), None),
    (_text(extra='{"ArrDelay": 1}'), None),
    (_text(ArrDelay="1.0"), "bad_value"),
    (_text(Origin="true"), "bad_value"),
    (_text(Origin='{"a": "b"}'), "bad_value"),
    (_text(Origin="null"), "bad_value"),
    (_text() + " trailing", "bad_json"),
    (_text() + _text(), "bad_json"),
    (_text() + ', "more": 1', "bad_json"),
    (_text() + "," + _text(), "bad_json"),
    (_text().replace('"', "'"), "bad_json"),
    (_text(Origin='"Q\udcff"'), "bad_json"),
])
def test_only_exact_messages_are_accepted(spark, value, reason):
    raw = bytearray(value.encode("utf-8", "surrogateescape"))
    topic = spark.createDataFrame([(0, 0, None, raw)], TOPIC_SCHEMA)
    row = decode_with_reason(topic).first()
    assert row.reason == reason
    assert set(CORE_NAMES) <= set(row.asDict())


def test_equal_values_have_no_fitted_slope(spark):
    same = spark.range(13).select(F.lit(5).alias("n"))
    assert ds.fit_power_function(same, "n").first().a is None
    assert ds.fit_lognormal(same, "n").first().shape == 0
    assert all(r.lognormal is None and r.power is None for r in ds.fitted_ccdf(same, "n").collect())


def test_topic_of_rejects_lands_no_rows(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    topic.append(spark, spark.createDataFrame([(bytearray(b"{"),)], "value binary"))
    landed = stream_ingest_messages(spark, topic, str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    assert landed.count() == 0

"""Flight messages: decoding against Python's json module, the encode/decode
round trip, consuming from committed positions, and key-value exports."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from tarmac.operators import messages as msg
from tarmac.operators.cleaning import clean_flights
from tarmac.plans import jobs, questions
from tarmac.schema import CORE_NAMES
from tarmac.sources.stores import KeyValueStore, OffsetStore
from tarmac.sources.tables import read_table, table_path
from tarmac.sources.topic import FolderTopic, KafkaTopic

INTS = {"DayOfWeek", "CRSDepTime", "DepTime", "CRSArrTime", "ArrTime"}
FLOATS = {"DepDelay", "ArrDelay"}


def _convert(name, v):
    if not isinstance(v, str) or v == "":
        return None
    if name in INTS:
        return int(float(v)) if re.fullmatch(r"\s*[+-]?\d+(\.0*)?\s*", v) else None
    if name in FLOATS:
        return float(v) if re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", v) else None
    if name == "FlightDate":
        try:
            return dt.datetime.strptime(v, "%Y-%m-%d").date() if re.fullmatch(r"\d{4}-\d{2}-\d{2}", v) else None
        except ValueError:
            return None
    return v


def expected_decode(value: bytes | None):
    """Brute force: the reason and the typed fields of one message."""
    if value is None:
        return "null_value", None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return "bad_json", None
    if not isinstance(obj, dict):
        return "bad_json", None
    if any(n not in obj for n in CORE_NAMES):
        return "missing_field", None
    typed = tuple(_convert(n, obj[n]) for n in CORE_NAMES)
    if any(v is None for v in typed):
        return "bad_value", None
    return None, typed


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_decode_matches_python_json(spark, request, which):
    root = request.getfixturevalue(which)
    topic = read_table(spark, root, "flight_messages")
    expected = {}
    for r in topic.collect():
        expected[(r.topic_partition, r.topic_offset)] = expected_decode(r.value)
    got = {(r.topic_partition, r.topic_offset): (None, tuple(r[n] for n in CORE_NAMES))
           for r in msg.decode_flight_messages(topic).collect()}
    got_rejects = {(r.topic_partition, r.topic_offset): r.reason for r in msg.message_rejects(topic).collect()}
    assert len(got) + len(got_rejects) == topic.count()
    for key, (reason, typed) in expected.items():
        if reason is None:
            assert got[key] == (None, typed), key
        else:
            assert got_rejects[key] == reason, key


def test_invented_messages(spark):
    # Made-up messages covering each way a message can be rejected.
    good = {"DayOfWeek": "4", "FlightDate": "2008-02-28", "UniqueCarrier": "ZZ", "FlightNum": "1",
            "Origin": "AAA", "Dest": "BBB", "CRSDepTime": "710", "DepTime": "708.0", "DepDelay": "-2.0",
            "CRSArrTime": "830", "ArrTime": "825.0", "ArrDelay": "-5.0"}
    cases = [
        (json.dumps(good), None),
        (json.dumps({**good, "Extra": "x"}), None),
        (json.dumps(good)[:40], "bad_json"),
        ("[1, 2]", "bad_json"),
        (None, "null_value"),
        (json.dumps({k: v for k, v in good.items() if k != "ArrDelay"}), "missing_field"),
        (json.dumps({**{k: v for k, v in good.items() if k != "ArrDelay"}, "arrDelay": "1.0"}), "missing_field"),
        (json.dumps({**good, "ArrDelay": ""}), "bad_value"),
        (json.dumps({**good, "ArrDelay": None}), "bad_value"),
        (json.dumps({**good, "FlightDate": "2007-02-29"}), "bad_value"),
        (json.dumps({**good, "DepTime": "708.5"}), "bad_value"),
    ]
    rows = [(0, i, dt.datetime(2008, 1, 1), None if v is None else v.encode()) for i, (v, _) in enumerate(cases)]
    topic = spark.createDataFrame(rows, "topic_partition int, topic_offset long, ingest_time timestamp, value binary")
    reasons = {r.topic_offset: r.reason for r in msg.decode_with_reason(topic).collect()}
    assert reasons == {i: reason for i, (_, reason) in enumerate(cases)}


def test_publish_round_trip(spark, odd, tmp_path):
    flights = clean_flights(read_table(spark, odd, "ontime_raw"))
    topic = FolderTopic(str(tmp_path / "topic"))
    topic.append(spark, msg.encode_flights(flights, 2008))
    sent = topic.read(spark)
    assert sent.count() == flights.count()
    assert sent.select("topic_partition", "topic_offset").distinct().count() == sent.count()
    decoded = msg.decode_flight_messages(sent).select(*CORE_NAMES)
    rebased = msg.rebase_year(flights, 2008)
    assert decoded.exceptAll(rebased).count() == 0 and rebased.exceptAll(decoded).count() == 0
    texts = msg.wire_values(sent).collect()
    assert all(re.fullmatch(r"-?\d+\.\d", t.ArrDelay) and "." not in t.CRSDepTime for t in texts)
    assert all(t.FlightDate.startswith("2008-") for t in texts)


def test_rebase_year_keeps_weekday_and_drops_missing_leap_day(spark):
    from tarmac.schema import CORE_SCHEMA

    row = (5, dt.date(2008, 2, 29), "ZZ", "1", "AAA", "BBB", 700, 700, 0.0, 800, 800, 0.0)
    df = spark.createDataFrame([row], CORE_SCHEMA)
    out = msg.rebase_year(df, 2007).first()
    assert out.FlightDate is None and out.DayOfWeek == 5
    assert msg.rebase_year(df, 2012).first().FlightDate == dt.date(2012, 2, 29)


def test_consume_commits_positions(spark, sf001, tmp_path):
    topic = FolderTopic(table_path(sf001, "flight_messages"))
    committed = read_table(spark, sf001, "topic_offsets")
    offsets = OffsetStore(str(tmp_path / "offsets"))
    offsets.load(spark, committed)
    starts = {r.topic_partition: r.committed_offset
              for r in committed.where("consumer_group = 'store_writer'").collect()}
    first = jobs.consume_job(spark, topic, offsets, "store_writer").collect()
    assert first
    for r in first:
        start = starts.get(r.topic_partition)
        assert start is None or r.topic_offset >= start
    accepted = msg.decode_flight_messages(topic.read(spark)).collect()
    expected = {(r.topic_partition, r.topic_offset) for r in accepted
                if starts.get(r.topic_partition) is None or r.topic_offset >= starts[r.topic_partition]}
    assert {(r.topic_partition, r.topic_offset) for r in first} == expected
    assert jobs.consume_job(spark, topic, offsets, "store_writer").count() == 0
    others = offsets.read(spark).where("consumer_group <> 'store_writer'")
    assert others.exceptAll(committed.where("consumer_group <> 'store_writer'")).count() == 0


def test_consuming_starts_at_the_committed_positions(spark, sf001):
    next_ones = msg.consume_from(read_table(spark, sf001, "flight_messages"), read_table(spark, sf001, "topic_offsets"), "store_writer")
    plan = next_ones._jdf.queryExecution().executedPlan().toString()
    assert any("GreaterThanOrEqual(topic_offset" in line for line in plan.splitlines() if "PushedFilters" in line)
    topic = KafkaTopic("broker:9092", "flights", partitions=3)
    assert json.loads(topic.starting_offsets({0: 5, 2: 9})) == {"flights": {"0": 5, "1": -2, "2": 9}}
    assert KafkaTopic("broker:9092", "flights").starting_offsets({0: 5}) == topic.starting_offsets({}) == "earliest"


def test_kv_weekday_export(spark, sf001):
    out = {r.DayOfWeek: r for r in questions.kv_weekday_export(spark, sf001).collect()}
    means = {r.DayOfWeek: r.AvgArrDelay for r in questions.weekday_ranking(spark, sf001).collect()}
    for day, mean in means.items():
        assert out[day].written and out[day].avg_delay == mean
    stored = {int(r.item_key): float(r.item_value) for r in read_table(spark, sf001, "store_items")
              .where("table_name = 'weekday_delay'").collect()}
    for day, value in stored.items():
        if day not in means:
            assert out[day].avg_delay == value and not out[day].written


def test_kv_route_export(spark, sf001):
    out = {r.item_key: r for r in questions.kv_route_export(spark, sf001).collect()}
    means = {f"{r.Origin}-{r.Dest}": r.AvgArrDelay for r in questions.route_arrival_delay(spark, sf001).collect()}
    stored = {r.item_key: float(r.item_value) for r in read_table(spark, sf001, "store_items")
              .where("table_name = 'route_delay'").collect()}
    assert set(out) == set(means) | set(stored)
    for key, r in out.items():
        if key in means:
            assert r.written and r.avg_delay == means[key]
        else:
            assert not r.written and r.avg_delay == stored[key]


def test_store_keeps_other_tables(spark, sf001, tmp_path):
    store = KeyValueStore(str(tmp_path / "store"))
    items = read_table(spark, sf001, "store_items")
    store.load(spark, items)
    upsert = items.where("table_name = 'route_delay'").limit(3).withColumn("item_value", F.lit("1.5"))
    store.apply(spark, upsert)
    after = store.read(spark)
    assert after.count() == items.count()
    assert after.where("table_name <> 'route_delay'").exceptAll(items.where("table_name <> 'route_delay'")).count() == 0
    assert after.where("item_value = '1.5'").count() == 3


def test_repeated_extra_fields_and_long_numbers(spark):
    fields = {"DayOfWeek": "1", "FlightDate": "2008-01-07", "UniqueCarrier": "AA", "FlightNum": "7", "Origin": "AAA", "Dest": "BBB", "CRSDepTime": "00000000710",
              "DepTime": "712.0", "DepDelay": "2.0", "CRSArrTime": "900", "ArrTime": "905.0", "ArrDelay": "5.0"}
    text = json.dumps(fields)
    messages = {
        text: None,
        text[:-1] + ', "x": 1, "x": 2}': None,
        text[:-1] + ', "x": {"ArrDelay": 5}}': None,
        text.replace("ArrDelay", "\\u0041rrDelay"): None,
        text.replace('"5.0"', "5.0"): "bad_value",
        text.replace('"5.0"', "null"): "bad_value",
        text.replace("00000000710", "99999999999"): "bad_value",
        text + " x": "bad_json",
        f"{text}, {text}": "bad_json",
        f"[{text}]": "bad_json",
        "null": "bad_json",
    }
    topic = spark.createDataFrame([(0, i, m.encode()) for i, m in enumerate(messages)], "topic_partition int, topic_offset long, value binary")
    found = {r.value_text: r for r in msg.decode_with_reason(topic).collect()}
    assert {m: r.reason for m, r in found.items()} == messages
    assert found[text].CRSDepTime == 710

"""Jobs that run from stored input to their results: what a stop, a repeat or a refusal does to them."""

from __future__ import annotations

import io
import json
import os
import zipfile
from collections import Counter
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from tarmac.operators import answers as an
from tarmac.operators import messages as msg
from tarmac.plans import jobs, questions
from tarmac.schema import CORE_SCHEMA, RECORD_NAMES
from tarmac.sources.stores import DynamoStore, DynamoTable, KeyValueStore, OffsetStore
from tarmac.sources.tables import read_table, table_path
from tarmac.sources.topic import FolderTopic
from tarmac.streaming import jobs as sj
from tests.conftest import assert_same_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


# Boards of the whole topic


def test_boards_resume_and_survive_a_repeated_batch(spark, sf001, tmp_path):
    stored = read_table(spark, sf001, "flight_messages").repartition(4).cache()
    topic, output, checkpoint = (str(tmp_path / n) for n in ("topic", "output", "checkpoint"))
    early = stored.where("ingest_time < timestamp'2026-11-05'")
    early.write.parquet(topic)

    def run():
        return rows(sj.live_boards(spark, FolderTopic(topic), output, checkpoint, printed=1))

    def expected(messages):
        return rows(an.delay_boards(an.delay_answers(an.flight_totals(msg.decode_flight_messages(messages)))))

    first = run()
    assert_same_rows([r[1:] for r in first], expected(early))
    assert run() == first
    stored.where("ingest_time >= timestamp'2026-11-05'").write.mode("append").parquet(topic)
    second = run()
    days = sorted({r[0] for r in second})
    assert len(days) == 2
    assert_same_rows([r[1:] for r in second if r[0] == days[1]], expected(stored))
    # A job stopped after it wrote its boards has not noted the batch as done, and repeats it.
    commits = os.path.join(checkpoint, "boards", "commits")
    last = max(n for n in os.listdir(commits) if n.isdigit())
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    assert_same_rows(run(), second)
    assert spark.read.parquet(f"{output}/boards").count() == len(second)
    assert spark.read.parquet(f"{output}/rejects").count() == msg.message_rejects(stored).count()


# The remote store


def remote(folder):
    """A stand-in for the remote store: a file per item.  It is busy at times: every key must be sent twice."""
    folder = str(folder)

    def connect(name, region):
        class Client:
            def batch_write_item(self, RequestItems):
                left = {}
                for table, requests in RequestItems.items():
                    assert len(requests) <= 25
                    for request in requests:
                        item = request["PutRequest"]["Item"]
                        path = os.path.join(folder, table, quote(str(item["id"]), safe=""))
                        with open(path + ".sent", "a") as f:
                            f.write("x")
                        if os.path.getsize(path + ".sent") % 2:
                            left.setdefault(table, []).append(request)
                        else:
                            with open(path, "w") as f:
                                json.dump([[str(v), type(v).__name__] for v in (item["id"], item["delay"])], f)
                return {"UnprocessedItems": left}

        class Table:
            class meta:
                client = Client()

            def scan(self, Segment, TotalSegments, ExclusiveStartKey=-1):
                from decimal import Decimal

                names = sorted(n for n in os.listdir(os.path.join(folder, name)) if not n.endswith(".sent"))[Segment::TotalSegments]
                page = []
                for file in names[ExclusiveStartKey + 1 : ExclusiveStartKey + 4]:
                    with open(os.path.join(folder, name, file)) as f:
                        key, value = (Decimal(v) if kind == "Decimal" else v for v, kind in json.load(f))
                    page.append({"id": key, "delay": value})
                more = ExclusiveStartKey + 3 < len(names) - 1
                return {"Items": page, "LastEvaluatedKey": ExclusiveStartKey + 3 if more else None}

        return Table()

    return DynamoStore({"weekday_delay": DynamoTable("days", "id", "delay"), "route_delay": DynamoTable("routes", "id", "delay")}, segments=2, connect=connect)


def some_flights(spark, delay=0.0):
    """Made-up flights: seven routes from AAA, and one that is not flown back."""
    values = [(1 + i % 7, "2008-01-01", "XX", str(i), "AAA", f"BB{chr(65 + i % 7)}", 700, 705, 5.0, 900, 910, float(i % 5) + delay) for i in range(60)]
    return spark.createDataFrame(values, ", ".join(f"{f.name} {'string' if f.name == 'FlightDate' else f.dataType.simpleString()}" for f in CORE_SCHEMA)).withColumn(
        "FlightDate", F.to_date("FlightDate"))


def test_only_changes_are_sent_until_they_are_accepted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tarmac.sources.stores.time.sleep", lambda seconds: None)
    store = remote(tmp_path)
    with pytest.raises(Exception):
        jobs.sync_delays(spark, some_flights(spark), store)
    for name in ("days", "routes"):
        (tmp_path / name).mkdir()
    (tmp_path / "routes" / "aaa-BBA").write_text('[["aaa-BBA", "str"], ["1.5", "Decimal"]]')
    first = jobs.sync_delays(spark, some_flights(spark), store)
    assert Counter(r.action for r in first.collect()) == {"insert": 14, "orphan": 1}
    held = {(r.table_name, r.item_key): (r.key_type, r.value_type, float(r.item_value)) for r in store.read(spark).collect()}
    assert len(held) == 15
    assert all(held[r.table_name, r.item_key][2] == r.new_value for r in first.where("action = 'insert'").collect())
    assert held["weekday_delay", "1"][:2] == ("N", "S") and held["route_delay", "AAA-BBA"][:2] == ("S", "N")
    sent = sum(p.stat().st_size for p in tmp_path.glob("*/*.sent"))
    assert sent == 28
    second = jobs.sync_delays(spark, some_flights(spark), store)
    assert Counter(r.action for r in second.collect()) == {"keep": 14, "orphan": 1}
    assert sum(p.stat().st_size for p in tmp_path.glob("*/*.sent")) == sent
    third = jobs.sync_delays(spark, some_flights(spark, 1.0), store)
    assert {r.action for r in third.where("new_value IS NOT NULL").collect()} == {"update"}


def test_a_missing_store_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.sync_delays(spark, some_flights(spark), KeyValueStore(str(tmp_path / "none")))
    with pytest.raises(FileNotFoundError):
        jobs.catch_up_consumers(spark, FolderTopic(str(tmp_path)), OffsetStore(str(tmp_path / "none")), str(tmp_path / "landed"))
    assert os.listdir(tmp_path) == []


def test_store_addresses():
    store = jobs._store_of("dynamodb://days/day/delay/routes/route/mean", "weekday_delay", "route_delay")
    assert store.tables == {"weekday_delay": DynamoTable("days", "day", "delay"), "route_delay": DynamoTable("routes", "route", "mean")}
    with pytest.raises(ValueError):
        jobs._store_of("dynamodb://days/day/delay", "weekday_delay", "route_delay")


# Consumer groups


def test_groups_catch_up_and_then_read_nothing(spark, sf001, tmp_path):
    topic, offsets, landed = FolderTopic(table_path(sf001, "flight_messages")), OffsetStore(str(tmp_path / "offsets")), str(tmp_path / "landed")
    offsets.load(spark, read_table(spark, sf001, "topic_offsets"))
    first = jobs.catch_up_consumers(spark, topic, offsets, landed).collect()
    read = jobs.messages_of(spark, landed, "store_writer").groupBy("topic_partition").agg(
        F.count_if(F.col("reason").isNull()).alias("accepted"), F.count_if(F.col("reason").isNotNull()).alias("rejected"), F.min("topic_offset").alias("low"))
    mine = {r.topic_partition: r for r in first if r.consumer_group == "store_writer"}
    assert {r.topic_partition: (r.accepted, r.rejected) for r in read.collect()} == {p: (r.accepted, r.rejected) for p, r in mine.items()}
    assert all(r.low >= mine[r.topic_partition].start_offset for r in read.collect())
    second = jobs.catch_up_consumers(spark, topic, offsets, landed).collect()
    ends = {(r.consumer_group, r.topic_partition): r.next_offset for r in first}
    assert {(r.consumer_group, r.topic_partition): r.start_offset for r in second} == ends
    assert all((r.accepted, r.rejected, r.next_offset) == (0, 0, r.start_offset) for r in second)
    assert jobs.messages_of(spark, landed, "store_writer").count() == sum(r.accepted + r.rejected for r in mine.values())


def test_lost_flights_can_be_sent_again(spark, tmp_path):
    flights = some_flights(spark).unionByName(some_flights(spark).limit(5))
    topic, output = FolderTopic(str(tmp_path / "topic")), str(tmp_path / "out")
    arrived = some_flights(spark).where("FlightNum NOT IN ('1', '7')")
    topic.append(spark, msg.encode_flights(arrived.unionByName(arrived.where("FlightNum = '20'"))))
    topic.append(spark, spark.sql("SELECT encode('{', 'UTF-8') AS value"))

    def audit():
        found = jobs.audit_published_flights(spark, flights, topic, output)
        return found.groupBy().sum("sent", "received", "lost", "surplus").first()

    first = audit()
    assert first[0] == 65 and first[1] == 59 and first[0] - first[2] == first[1] - first[3] and first[3] == 1
    assert spark.read.parquet(f"{output}/rejects").count() == 1
    topic.append(spark, spark.read.parquet(f"{output}/lost"))
    assert tuple(audit()) == (65, 66, 0, 1)


# Deliveries and forecasts


def test_deliveries_load_once_and_replace_themselves(spark, sf001, tmp_path):
    raw = read_table(spark, sf001, "ontime_raw").where("SourceFile LIKE 'On_Time_2008_%'").cache()
    table = str(tmp_path / "table")
    early = raw.where("SourceFile IN ('On_Time_2008_1.csv', 'On_Time_2008_3.csv')")
    jobs.load_deliveries(spark, early, table)
    folders = {p for p in (tmp_path / "table" / "flights").glob("*/*/*")}
    # Half a load, as a stopped run leaves it.
    spark.read.parquet(table + "/flights").limit(9).withColumn("load", F.lit("stopped")).write.mode("append").partitionBy("flight_month", "delivery", "load").parquet(table + "/flights")
    several = jobs.load_deliveries(spark, raw.union(raw.limit(3).withColumn("SourceFile", F.lit("On_Time_2008_01.csv"))), table)
    assert_same_rows(rows(several), rows(jobs.load_deliveries(spark, raw, str(tmp_path / "other"))))
    assert folders < {p for p in (tmp_path / "table" / "flights").glob("*/*/*")}
    loads = spark.read.parquet(table + "/flights").select("delivery", "load").where("load <> 'stopped'").distinct()
    assert loads.count() == raw.select("SourceFile").distinct().count()
    before = jobs.loaded_flights(spark, table).count()
    jobs.load_deliveries(spark, early.where("SourceFile = 'On_Time_2008_1.csv' AND Cancelled = 0").limit(10), table)
    left = jobs.loaded_flights(spark, table)
    assert left.where("delivery = date'2008-01-01'").count() <= 10 and left.count() < before


def test_forecasts_do_not_use_later_arrivals(spark, sf001, tmp_path):
    flights = questions.flights(spark, sf001).cache()
    later = F.col("FlightDate") >= F.lit("2009-01-01").cast("date")
    model, output = str(tmp_path / "model"), str(tmp_path / "out")

    def forecasts(known):
        jobs.learn_arrival_delay(known, model)
        return Counter((r.FlightDate, r.FlightNum, r.Origin, r.CRSDepTime, round(r.forecast, 6)) for r in jobs.forecast_job(spark, known, model, output).collect())

    found = forecasts(flights)
    errors = spark.read.parquet(f"{output}/errors").first()
    assert errors.flights == flights.where(later).count() == sum(found.values())
    assert errors.forecast_error <= 1.05 * errors.plain_error
    assert forecasts(flights.withColumn("ArrDelay", F.when(later, 999.0).otherwise(F.col("ArrDelay")))) == found
    assert sum(forecasts(flights.where(later)).values()) == 0


# From archives to answers


def archive(members):
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        for name, lines in members.items():
            z.writestr(name, "\n".join(lines) + "\n")
    return data.getvalue()


def line(day, carrier, origin, dest, clock, delay, cancelled=0):
    """A made-up record as a line of a monthly file."""
    known = {"Year": 2008, "Month": 1, "DayofMonth": day, "DayOfWeek": day, "FlightDate": f"2008-01-{day:02}", "UniqueCarrier": carrier, "AirlineID": 1,
             "FlightNum": "12", "Origin": origin, "Dest": dest, "CRSDepTime": clock, "DepTime": clock, "DepDelay": f"{delay}.00", "CRSArrTime": 1500, "ArrTime": 1500,
             "ArrDelay": f"{delay + 1}.00", "Cancelled": f"{cancelled}.00", "Diverted": "0.00"}
    return ",".join(str(known.get(n, "")) for n in RECORD_NAMES)


def test_archives_become_answers(spark, tmp_path):
    header = ",".join(RECORD_NAMES)
    january = [header, line(1, "XX", "AAA", "BBB", 900, 4), line(1, "YY", "AAA", "BBB", 930, 6), line(3, "XX", "BBB", "CCC", 1300, -2), "2008,torn", line(3, "YY", "BBB", "CCC", 1300, 9, 1)]
    (tmp_path / "in" / "2008").mkdir(parents=True)
    (tmp_path / "in" / "2008" / "a.zip").write_bytes(archive({"jan.csv": january, "readme.html": ["<p>,</p>"], "feb.csv": [header]}))
    output = str(tmp_path / "out")
    for _ in range(2):
        jobs.main(["answers", str(tmp_path / "in"), output])
    answers = {(r.answer, r.origin, r.entry): (r.value, r.rank) for r in spark.read.parquet(f"{output}/answers").collect()}
    assert answers == {
        ("carriers", "", "XX"): (2.0, 1), ("carriers", "", "YY"): (7.0, 2), ("weekdays", "", "1"): (6.0, 2), ("weekdays", "", "3"): (-1.0, 1),
        ("routes", "AAA", "BBB"): (6.0, 1), ("routes", "BBB", "CCC"): (-1.0, 1),
        ("origin_carriers", "AAA", "XX"): (4.0, 1), ("origin_carriers", "AAA", "YY"): (6.0, 2), ("origin_carriers", "BBB", "XX"): (-2.0, 1),
        ("origin_destinations", "AAA", "BBB"): (5.0, 1), ("origin_destinations", "BBB", "CCC"): (-2.0, 1),
        ("airports", "", "BBB"): (3.0, 1), ("airports", "", "AAA"): (2.0, 2), ("airports", "", "CCC"): (1.0, 3)}
    reject = spark.read.parquet(f"{output}/rejects").first()
    assert (reject.path.endswith("a.zip"), reject.member, reject.line_no, reject.line) == (True, "jan.csv", 5, "2008,torn")
    assert [tuple(r)[1:] for r in spark.read.parquet(f"{output}/funnel").collect()] == [("jan.csv", 4, 3, 3)]
    assert [(r.l_Flight, r.r_Flight, r.TotDelay) for r in spark.read.parquet(f"{output}/trips").collect()] == [("XX 12", "XX 12", 4.0)]
    assert spark.read.parquet(f"{output}/flights").where("FlightYear = 2008").count() == 3

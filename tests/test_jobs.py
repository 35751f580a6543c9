"""Jobs that write results, run through the command line."""

from __future__ import annotations

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from tarmac.operators import delays as dl
from tarmac.operators import messages as msg
from tarmac.plans import jobs, questions
from tarmac.sources.tables import read_table, table_path


def test_reports_are_single_csv_files(spark, odd, tmp_path):
    cleaned = str(tmp_path / "clean")
    jobs.main(["clean", table_path(odd, "ontime_raw"), cleaned])
    flights = spark.read.parquet(f"{cleaned}/parquet")
    for job, expected in (("worst-carriers", dl.worst_carriers(flights)),
                          ("weekdays", dl.weekday_ranking(flights))):
        report = str(tmp_path / job)
        jobs.main([job, f"{cleaned}/parquet", report])
        files = glob.glob(os.path.join(report, "part-*.csv"))
        assert len(files) == 1
        with open(files[0], newline="") as fh:
            rows = list(csv.reader(fh))
        assert rows[0] == expected.columns
        want = expected.orderBy("position").collect()
        assert [int(r[0]) for r in rows[1:]] == [w.position for w in want]
        assert [float(r[2]) for r in rows[1:]] == [w.AvgArrDelay for w in want]


def test_extended_and_archives_jobs(spark, odd, tmp_path):
    jobs.main(["clean-extended", table_path(odd, "ontime_raw"), str(tmp_path / "ext")])
    ext = spark.read.parquet(str(tmp_path / "ext"))
    assert ext.count() == questions.clean_flights_extended(spark, odd).count()
    assert "Year" in ext.columns


def test_publish_decode_consume(spark, odd, tmp_path):
    cleaned = str(tmp_path / "clean")
    jobs.main(["clean", table_path(odd, "ontime_raw"), cleaned])
    topic = str(tmp_path / "topic")
    jobs.main(["publish", f"{cleaned}/parquet", topic])
    n = spark.read.parquet(f"{cleaned}/parquet").count()
    assert spark.read.parquet(topic).count() == n
    jobs.main(["decode", topic, str(tmp_path / "decoded")])
    assert spark.read.parquet(str(tmp_path / "decoded/flights")).count() == n
    assert spark.read.parquet(str(tmp_path / "decoded/quarantine")).count() == 0
    store = str(tmp_path / "offsets")
    jobs.main(["consume", topic, store, "--group", "g1"])
    from tarmac.sources.stores import OffsetStore

    committed = OffsetStore(store).read(spark)
    last = spark.read.parquet(topic).groupBy("topic_partition").agg(F.max("topic_offset").alias("m"))
    joined = committed.join(last, "topic_partition")
    assert joined.where(F.col("committed_offset") != F.col("m") + 1).count() == 0
    assert joined.count() == last.count()


def test_kv_and_stream_ingest_jobs(spark, odd, tmp_path):
    from tarmac.sources.stores import KeyValueStore

    cleaned = str(tmp_path / "clean")
    jobs.main(["clean", table_path(odd, "ontime_raw"), cleaned])
    store = KeyValueStore(str(tmp_path / "store"))
    store.load(spark, read_table(spark, odd, "store_items"))
    started = spark.range(1).select(F.current_timestamp()).first()[0]
    jobs.main(["kv-weekdays", f"{cleaned}/parquet", str(tmp_path / "store")])
    jobs.main(["kv-routes", f"{cleaned}/parquet", str(tmp_path / "store")])
    after = store.read(spark)
    routes = dl.route_arrival_delay(spark.read.parquet(f"{cleaned}/parquet")).count()
    fresh = after.where((F.col("table_name") == "route_delay") & (F.col("updated_at") >= F.lit(started)))
    assert fresh.count() == routes
    table = str(tmp_path / "landed")
    jobs.main(["ingest-stream", table_path(odd, "flight_messages"), table,
               "--checkpoint", str(tmp_path / "ck")])
    landed = spark.read.parquet(table).count()
    assert landed == msg.decode_flight_messages(read_table(spark, odd, "flight_messages")).count()


def test_stream_jobs_on_the_command_line(spark, odd, tmp_path, capfd):
    topic = table_path(odd, "flight_messages")
    flights = msg.decode_flight_messages(read_table(spark, odd, "flight_messages"))
    origin = flights.groupBy("Origin").count().orderBy(F.desc("count"), "Origin").first().Origin
    jobs.main(["stream-weekdays", topic, str(tmp_path / "weekdays")])
    jobs.main(["stream-top-carriers", topic, str(tmp_path / "carriers"), "--codes", origin])
    jobs.main(["stream-trips", topic, str(tmp_path / "trips")])
    assert "TotDelay" in capfd.readouterr().out
    assert {r.Origin for r in spark.read.parquet(str(tmp_path / "carriers/result")).collect()} == {origin}
    assert spark.read.parquet(str(tmp_path / "weekdays/result")).count() == flights.select("DayOfWeek").distinct().count()
    with pytest.raises(SystemExit):
        jobs.main(["stream-routes", topic, str(tmp_path / "routes")])

"""Streaming jobs equal their batch answers over several micro-batches, after
a stop and restart, and after a replayed micro-batch."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tarmac.operators import airports as ap
from tarmac.operators import delays as dl
from tarmac.operators import itineraries as it
from tarmac.operators import messages as msg
from tarmac.sources.stores import KeyValueStore
from tarmac.sources.tables import read_table
from tarmac.sources.topic import FolderTopic
from tarmac.streaming import jobs as sj
from tests.conftest import assert_same_rows

PARTS = 4


@pytest.fixture(scope="module")
def split_topic(spark, tmp_path_factory):
    """The sf0.01 topic cut into four files by offset: (folder of the pieces,
    folder of the first two, the messages)."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    messages = read_table(spark, root, "flight_messages")
    base = tmp_path_factory.mktemp("topic")
    cut = messages.withColumn("_part", (F.col("topic_offset") % PARTS).cast("int"))
    full, half = str(base / "full"), str(base / "half")
    for part in range(PARTS):
        piece = cut.where(F.col("_part") == part).drop("_part").coalesce(1)
        piece.write.parquet(f"{full}/part{part}")
        if part < 2:
            piece.write.parquet(f"{half}/part{part}")
    return full, half, messages


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _grow(full, folder, parts):
    """Copy the first ``parts`` pieces of the topic into ``folder``."""
    for part in range(parts):
        target = os.path.join(folder, f"part{part}")
        if not os.path.exists(target):
            shutil.copytree(os.path.join(full, f"part{part}"), target)
    return _Glob(folder)


def _run_twice(spark, job, split_topic, tmp_path, **kwargs):
    """Run over half the files, stop, add the rest and resume."""
    full = split_topic[0]
    work, topic = str(tmp_path / "work"), str(tmp_path / "topic")
    job(spark, _grow(full, topic, 2), work, limit_per_trigger=1, **kwargs)
    return job(spark, _grow(full, topic, PARTS), work, limit_per_trigger=1, **kwargs)


class _Glob(FolderTopic):
    """A topic folder whose files sit one level down, read recursively."""

    def read_stream(self, spark, limit_per_trigger=None):
        from tarmac.schema import TOPIC_SCHEMA

        reader = spark.readStream.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true")
        if limit_per_trigger:
            reader = reader.option("maxFilesPerTrigger", limit_per_trigger)
        return reader.parquet(self.path)


def _forget(commits, batch):
    """Drop a micro-batch's commit entry (and its checksum) from a checkpoint."""
    for name in (str(batch), f".{batch}.crc"):
        path = os.path.join(commits, name)
        if os.path.exists(path):
            os.remove(path)


def test_best_carriers_and_weekdays(spark, split_topic, tmp_path):
    accepted = msg.decode_flight_messages(split_topic[2])
    got = _run_twice(spark, sj.stream_best_carriers, split_topic, tmp_path / "a")
    assert_same_rows(_rows(got), _rows(dl.best_carriers(accepted, 10)))
    got = _run_twice(spark, sj.stream_weekday_ranking, split_topic, tmp_path / "b")
    assert_same_rows(_rows(got), _rows(dl.weekday_ranking(accepted)))


def test_top_carriers_and_destinations(spark, split_topic, tmp_path):
    accepted = msg.decode_flight_messages(split_topic[2])
    origins = [r.Origin for r in accepted.groupBy("Origin").count().orderBy(F.desc("count")).limit(4).collect()]
    origins.append("NOPE")
    got = _run_twice(spark, sj.stream_top_carriers, split_topic, tmp_path / "a", origins=origins, k=10)
    ranked = dl.rank_within_origin(dl.origin_carrier_delay(dl.for_origins(accepted, origins)),
                                   "UniqueCarrier", "AvgDepDelay", 10, ties=False)
    expected = ranked.select("Origin", F.col("rank").alias("position"), "UniqueCarrier", "AvgDepDelay")
    assert_same_rows(_rows(got), _rows(expected))
    got = _run_twice(spark, sj.stream_top_destinations, split_topic, tmp_path / "b", origins=origins, k=10)
    ranked = dl.rank_within_origin(dl.route_departure_delay(dl.for_origins(accepted, origins)),
                                   "Dest", "AvgDepDelay", 10, ties=False)
    expected = ranked.select("Origin", F.col("rank").alias("position"), "Dest", "AvgDepDelay")
    assert_same_rows(_rows(got), _rows(expected))


def test_routes_and_popularity(spark, split_topic, tmp_path):
    accepted = msg.decode_flight_messages(split_topic[2])
    routes = [(r.Origin, r.Dest) for r in accepted.groupBy("Origin", "Dest").count()
              .orderBy(F.desc("count"), "Origin", "Dest").limit(3).collect()] + [("NOP", "ZZZ")]
    got = _run_twice(spark, sj.stream_route_delay, split_topic, tmp_path / "a", routes=routes)
    assert_same_rows(_rows(got), _rows(dl.selected_routes(spark, accepted, routes)))
    got = _run_twice(spark, sj.stream_airport_popularity, split_topic, tmp_path / "b")
    assert_same_rows(_rows(got), _rows(ap.airport_popularity(accepted)))
    assert sum(r.Movements for r in got.collect()) == 2 * accepted.count()
    got = _run_twice(spark, sj.stream_route_count, split_topic, tmp_path / "c")
    assert _rows(got) == _rows(dl.route_count(accepted))


def test_itineraries_across_batches(spark, split_topic, tmp_path):
    accepted = msg.decode_flight_messages(split_topic[2])
    got = _run_twice(spark, sj.stream_itineraries, split_topic, tmp_path / "a", year=2008)
    expected = it.itineraries(accepted, 2008)
    assert got.count() > 0
    assert_same_rows(_rows(got), _rows(expected))
    per_batch = _run_twice(spark, sj.stream_itineraries_per_batch, split_topic, tmp_path / "b", year=2008)
    assert per_batch.select("batch").distinct().count() >= 3
    # Trips found inside single batches are a sub-bag of the cumulative answer
    # only by value, so check the weaker law: every per-batch trip pairs legs
    # two days apart through one airport.
    for r in per_batch.limit(50).collect():
        assert r.l_Dest == r.r_Origin and r.TotDelay == r.l_ArrDelay + r.r_ArrDelay


def test_ingest_exactly_once_with_replay(spark, split_topic, tmp_path):
    full, half, messages = split_topic
    table, ck, topic = str(tmp_path / "flights"), str(tmp_path / "ck"), str(tmp_path / "topic")
    sj.stream_ingest_messages(spark, _grow(full, topic, 2), table, ck, limit_per_trigger=1)
    # Forget that the last micro-batch was committed, so the restart replays it.
    commits = os.path.join(ck, "landed", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    _forget(commits, last)
    got = sj.stream_ingest_messages(spark, _grow(full, topic, PARTS), table, ck, limit_per_trigger=1)
    assert_same_rows(_rows(got), _rows(msg.decode_flight_messages(messages)))
    rejects = spark.read.parquet(table + "_rejects")
    assert rejects.count() == msg.message_rejects(messages).count()


def test_itinerary_legs_survive_replay(spark, split_topic, tmp_path):
    full, half, messages = split_topic
    work = str(tmp_path / "w")
    sj.stream_itineraries(spark, _Glob(full), work, 2008, limit_per_trigger=1)
    commits = os.path.join(work, "checkpoints", "legs", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    _forget(commits, last)
    got = sj.stream_itineraries(spark, _Glob(full), work, 2008, limit_per_trigger=1)
    assert_same_rows(_rows(got), _rows(it.itineraries(msg.decode_flight_messages(messages), 2008)))


def test_kv_origin_carrier(spark, split_topic, tmp_path):
    full, half, messages = split_topic
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    items = read_table(spark, root, "store_items")
    store = KeyValueStore(str(tmp_path / "store"))
    store.load(spark, items)
    accepted = msg.decode_flight_messages(messages)
    origins = [r.Origin for r in accepted.groupBy("Origin").count().orderBy(F.desc("count")).limit(3).collect()]
    work, topic = str(tmp_path / "w"), str(tmp_path / "topic")
    first = sj.stream_kv_origin_carrier(spark, _grow(full, topic, 2), work, store, origins, 10,
                                        limit_per_trigger=1)
    written_first = {r.item_key for r in first.collect() if r.written}
    out = sj.stream_kv_origin_carrier(spark, _grow(full, topic, PARTS), work, store, origins, 10,
                                      limit_per_trigger=1)
    top = dl.rank_within_origin(dl.origin_carrier_delay(dl.for_origins(accepted, origins)),
                                "UniqueCarrier", "AvgDepDelay", 10, ties=False).collect()
    expected = {f"{r.Origin}-{r.UniqueCarrier}": r.AvgDepDelay for r in top}
    got = {r.item_key: r for r in out.collect()}
    listed = {k: r for k, r in got.items() if k.split("-", 1)[0] in origins}
    assert {k: r.avg_delay for k, r in listed.items()} == pytest.approx(expected)
    # A key is written by the run that last changed its value.
    written_second = {k for k, r in got.items() if r.written}
    assert set(listed) <= written_first | written_second
    assert all(k.split("-", 1)[0] in origins for k in written_first | written_second)
    before = {r.item_key: float(r.item_value) for r in items.where("table_name = 'origin_carrier_delay'").collect()}
    for k, r in got.items():
        if k.split("-", 1)[0] not in origins:
            assert r.avg_delay == before[k] and not r.written


def test_trip_scope_across_batches(spark, tmp_path):
    from tarmac.schema import CORE_SCHEMA
    from tests.test_itineraries import EDGE_FLIGHTS

    flights = spark.createDataFrame(EDGE_FLIGHTS, CORE_SCHEMA)
    topic = FolderTopic(str(tmp_path / "topic"))
    early = flights.where("FlightNum IN ('3', '5')")
    rest = flights.where("FlightNum NOT IN ('3', '5')")
    topic.append(spark, msg.encode_flights(early, None).coalesce(1))
    topic.append(spark, msg.encode_flights(rest, None).coalesce(1))

    def trips(df):
        return sorted((r.l_Flight.split()[1], r.r_Flight.split()[1], r.TotDelay) for r in df.collect())

    cumulative = sj.stream_itineraries(spark, topic, str(tmp_path / "c"), 2008, limit_per_trigger=1)
    assert trips(cumulative) == [("1", "5", -3.0), ("1", "7", -5.0), ("2", "5", -3.0), ("2", "7", -5.0)]
    per_batch = sj.stream_itineraries_per_batch(spark, topic, str(tmp_path / "b"), 2008, limit_per_trigger=1)
    batches = sorted(r.batch for r in per_batch.select("batch").distinct().collect())
    assert len(batches) == 2
    assert trips(per_batch.where(F.col("batch") == batches[0])) == [("3", "5", 11.0)]
    assert trips(per_batch.where(F.col("batch") == batches[1])) == [
        ("1", "6", 5.0), ("1", "7", -5.0), ("2", "6", 5.0), ("2", "7", -5.0)]


def test_itineraries_with_compaction(spark, split_topic, tmp_path):
    accepted = msg.decode_flight_messages(split_topic[2])
    got = _run_twice(spark, sj.stream_itineraries, split_topic, tmp_path / "a", year=2008, compact_every=2)
    assert os.path.isdir(tmp_path / "a" / "work" / "legs" / "compacted")
    assert_same_rows(_rows(got), _rows(it.itineraries(accepted, 2008)))
    legs = sj.current_best_legs(spark, str(tmp_path / "a" / "work" / "legs"))
    expected = it.best_legs(accepted, 2008)
    assert legs.exceptAll(expected).count() == 0 and expected.exceptAll(legs).count() == 0


def test_topic_folder_named_like_a_file(spark, split_topic, tmp_path):
    messages = split_topic[2]
    folder = tmp_path / "topic.parquet"
    messages.repartition(3).write.parquet(str(folder))
    got = sj.stream_route_count(spark, FolderTopic(str(folder)), str(tmp_path / "w"))
    assert _rows(got) == _rows(dl.route_count(msg.decode_flight_messages(messages)))

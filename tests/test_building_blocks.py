"""Smaller operators: column profiles, flag filter, month union, half-day
filter, the join form of best legs, flight readers and writers, row sinks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tarmac.operators import cleaning as cl
from tarmac.operators import itineraries as it
from tarmac.plans import questions
from tarmac.schema import CORE_NAMES, EXTENDED_NAMES, KEPT_RAW_NAMES
from tarmac.sources.tables import read_flights, read_table, write_flights


def test_keep_columns_and_completed(spark, odd):
    raw = read_table(spark, odd, "ontime_raw")
    kept = cl.keep_columns(raw, KEPT_RAW_NAMES + ["NotThere"])
    assert kept.columns == [c for c in raw.columns if c in KEPT_RAW_NAMES]
    done = cl.completed_flights(kept)
    assert "Cancelled" not in done.columns and "Diverted" not in done.columns
    assert done.count() == raw.where("Cancelled = 0 AND Diverted = 0").count()
    cleaned = cl.clean_flights(raw)
    ext = cl.clean_flights_extended(raw)
    assert ext.columns == EXTENDED_NAMES
    assert ext.count() <= done.count() and cleaned.count() <= done.count()


def test_cleaning_cases(spark):
    # Six made-up raw rows: valid, valid with a null in a column the profile
    # does not keep, cancelled, diverted, null flag, missing DepTime.
    base = dict(Year=2008, Month=3, DayofMonth=4, DayOfWeek=2, FlightDate="2008-03-04", UniqueCarrier="ZZ",
                AirlineID=1, TailNum="N1", FlightNum="10", Origin="AAA", OriginCityName="A", Dest="BBB",
                DestCityName="B", CRSDepTime=700, DepTime=705.0, DepDelay=5.0, DepDelayMinutes=5.0,
                CRSArrTime=800, ArrTime=810.0, ArrDelay=10.0, ArrDelayMinutes=10.0, Cancelled=0.0,
                CancellationCode=None, Diverted=0.0, Distance=100.0, SourceFile="f.csv")
    rows = [base, {**base, "TailNum": None}, {**base, "Cancelled": 1.0}, {**base, "Diverted": 1.0},
            {**base, "Cancelled": None}, {**base, "DepTime": None}]
    from tarmac.schema import RAW_SCHEMA

    raw = spark.createDataFrame([tuple(r[f.name] for f in RAW_SCHEMA.fields) for r in rows], RAW_SCHEMA)
    funnel = cl.cleaning_funnel(raw).first()
    assert (funnel.rows_read, funnel.rows_completed, funnel.rows_clean) == (6, 3, 2)
    assert cl.clean_flights(raw).columns == CORE_NAMES


def test_combine_months_keeps_repeats(spark, odd):
    flights = questions.flights(spark, odd)
    a = flights.select(*CORE_NAMES[:6])
    both = cl.combine_months(flights, a)
    assert both.count() == 2 * flights.count()
    assert both.where(F.col("ArrDelay").isNull()).count() == flights.count()


def test_departing_excludes_noon(spark, odd):
    flights = questions.flights(spark, odd)
    first = it.departing(flights, "first").count()
    second = it.departing(flights, "second").count()
    noon = flights.where("CRSDepTime = 1200").count()
    assert first + second + noon == flights.count()


def test_best_legs_are_the_group_minima(spark, sf001, odd):
    for root in (sf001, odd):
        legs = it.to_legs(questions.flights(spark, root), 2008)
        keys = ["half", "Origin", "Dest", "FlightDate"]
        minima = legs.groupBy(*keys).agg(F.min("ArrDelay").alias("ArrDelay"))
        want = legs.join(minima, [*keys, "ArrDelay"], "left_semi").select(*legs.columns)
        got = it.best_of(legs)
        assert want.exceptAll(got).count() == 0 and got.exceptAll(want).count() == 0


def test_flight_readers_and_writers(spark, odd, tmp_path):
    flights = questions.flights(spark, odd)
    write_flights(flights, str(tmp_path / "pq"))
    write_flights(flights, str(tmp_path / "csv"), fmt="csv")
    back_pq = read_flights(spark, str(tmp_path / "pq"))
    back_csv = read_flights(spark, str(tmp_path / "csv"), fmt="csv", cache=True)
    for back in (back_pq, back_csv):
        assert back.columns == CORE_NAMES
        assert back.exceptAll(flights).count() == 0 and flights.exceptAll(back).count() == 0
    back_csv.unpersist()


def test_results_do_not_depend_on_partitioning(spark, odd):
    from tarmac.operators import delays as dl

    flights = questions.flights(spark, odd)
    a = dl.top_carriers_by_origin(flights).collect()
    b = dl.top_carriers_by_origin(flights.repartition(7, "Dest")).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_foreach_writer_sees_every_row(spark, tmp_path):
    from tarmac.streaming.runner import foreach_writer, run_available

    folder = tmp_path / "in"
    spark.range(5).withColumn("d", F.lit(dt.date(2008, 1, 1))).write.parquet(str(folder))
    out = tmp_path / "seen"
    out.mkdir()

    def remember(row):
        (out / f"{row.id}.txt").write_text("x")

    stream = spark.readStream.schema("id long, d date").parquet(str(folder))
    run_available([foreach_writer(stream, remember, str(tmp_path / "ck"), complete=False)])
    assert sorted(p.name for p in out.iterdir()) == [f"{i}.txt" for i in range(5)]


def test_failed_stream_stops_the_others(spark, tmp_path):
    import pytest

    from tarmac.streaming.runner import run_available

    folder = tmp_path / "in"
    spark.range(3).write.parquet(str(folder))
    stream = spark.readStream.schema("id long").parquet(str(folder))

    def fail(batch, batch_id):
        raise RuntimeError("made-up failure for the test")

    good = stream.writeStream.format("noop").option("checkpointLocation", str(tmp_path / "a"))
    bad = stream.writeStream.foreachBatch(fail).option("checkpointLocation", str(tmp_path / "b"))
    with pytest.raises(Exception):
        run_available([bad, good])
    assert not any(q.isActive for q in spark.streams.active)

"""Two-leg trips on hand-made legs: clocks, noon, midnight, leap day, year end."""

from __future__ import annotations

import datetime as dt

import pytest

from tarmac.operators import itineraries as it
from tarmac.schema import CORE_SCHEMA


def _flight(num, date, origin, dest, clock, delay, carrier="ZZ"):
    d = dt.date.fromisoformat(date)
    return (d.isoweekday(), d, carrier, str(num), origin, dest, clock, clock, 0.0, clock, clock,
            float(delay))


EDGE_FLIGHTS = [
    _flight(1, "2008-02-28", "AAA", "BBB", 710, -5),
    _flight(2, "2008-02-28", "AAA", "BBB", 1159, -5),
    _flight(3, "2008-02-28", "AAA", "BBB", 5, 9),
    _flight(4, "2008-02-28", "AAA", "BBB", 1200, -50),
    _flight(5, "2008-03-01", "BBB", "CCC", 1201, 2),
    _flight(6, "2008-03-01", "BBB", "CCC", 1800, 10),
    _flight(7, "2008-03-01", "BBB", "AAA", 2359, 0),
    _flight(8, "2008-03-02", "BBB", "CCC", 1500, -30),
    _flight(9, "2008-02-29", "BBB", "CCC", 1500, -30),
    _flight(10, "2008-03-01", "BBB", "DDD", 2400, -20),
    _flight(11, "2008-03-01", "BBB", "DDD", 1500, 4),
    _flight(12, "2008-12-30", "AAA", "BBB", 900, 0),
    _flight(13, "2009-01-01", "BBB", "CCC", 1500, 0),
]


def test_edge_cases(spark):
    flights = spark.createDataFrame(EDGE_FLIGHTS, CORE_SCHEMA)
    rows = it.itineraries(flights, 2008).collect()
    got = sorted((r.l_Flight.split()[1], r.r_Flight.split()[1], r.TotDelay) for r in rows)
    assert got == [("1", "5", -3.0), ("1", "7", -5.0), ("2", "5", -3.0), ("2", "7", -5.0)]
    first = [r for r in rows if r.l_Flight == "ZZ 1"][0]
    assert first.l_CRSDep == "07:10 28/02/2008"
    assert {r.r_CRSDep for r in rows} == {"12:01 01/03/2008", "23:59 01/03/2008"}


def test_midnight_leg_wins_then_drops(spark):
    flights = spark.createDataFrame(EDGE_FLIGHTS, CORE_SCHEMA)
    best = it.best_legs(flights, 2008)
    bbb_ddd = [r.Flight for r in best.where("Origin = 'BBB' AND Dest = 'DDD'").collect()]
    assert bbb_ddd == ["ZZ 10"]
    mins = {(r.half, r.Origin, r.Dest, str(r.FlightDate)): r.MinArrDelay
            for r in it.min_leg_delay(flights, 2008).collect()}
    assert mins[("first", "AAA", "BBB", "2008-02-28")] == -5.0
    assert ("first", "BBB", "CCC", "2009-01-01") not in mins


# Two-leg trips invented for the test: first leg, then second leg, each with
# airports, carrier, number, scheduled clock and delay.
TRIPS = [
    ("2008-02-28", ("QAA", "QBB", "X1", "11", 615, -4), ("QBB", "QCC", "X2", "21", 1310, -9)),
    ("2008-05-17", ("QDD", "QBB", "X3", "12", 830, 6), ("QBB", "QEE", "X1", "22", 1745, -2)),
    ("2008-11-29", ("QCC", "QFF", "X2", "13", 1145, -17), ("QFF", "QAA", "X3", "23", 2205, 3)),
]


def test_later_flights_do_not_displace_the_best_trips(spark):
    rows = []
    for date, *legs in TRIPS:
        day = dt.date.fromisoformat(date)
        for leg, (origin, dest, carrier, number, clock, delay) in enumerate(legs):
            on = day + dt.timedelta(days=2 * leg)
            for late, name in ((0, number), (12, number + "5")):
                rows.append((on.isoweekday(), on, carrier, name, origin, dest, clock, clock, 0.0, clock, clock, float(delay + late)))
    got = {(r.l_Flight, r.l_CRSDep, r.r_Flight, r.r_CRSDep, r.TotDelay)
           for r in it.itineraries(spark.createDataFrame(rows, CORE_SCHEMA), 2008).collect()}
    assert got == {("X1 11", "06:15 28/02/2008", "X2 21", "13:10 01/03/2008", -13.0),
                   ("X3 12", "08:30 17/05/2008", "X1 22", "17:45 19/05/2008", 4.0),
                   ("X2 13", "11:45 29/11/2008", "X3 23", "22:05 01/12/2008", -14.0)}


def test_join_uses_airport_and_date_keys(spark):
    flights = spark.createDataFrame(EDGE_FLIGHTS, CORE_SCHEMA)
    plan = it.itineraries(flights, 2008)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("name", ["find_trips", "find_by_flights", "itineraries"])
def test_lookups_return_rows(spark, sf001, name):
    from tarmac.plans import questions

    assert getattr(questions, name)(spark, sf001).count() > 0


def test_best_legs_with_one_hot_group(spark):
    # One made-up route and day holding most legs, with ties at the minimum.
    rows = [_flight(n, "2008-05-05", "HUB", "SPK", 800, (n * 7) % 23 - 5) for n in range(1, 400)]
    rows += [_flight(900 + n, "2008-05-06", "AAA", "BBB", 900, n) for n in range(5)]
    flights = spark.createDataFrame(rows, CORE_SCHEMA)
    got = sorted(r.Flight for r in it.best_legs(flights, 2008).collect())
    lowest = min((n * 7) % 23 - 5 for n in range(1, 400))
    want = sorted([f"ZZ {n}" for n in range(1, 400) if (n * 7) % 23 - 5 == lowest] + ["ZZ 900"])
    assert got == want and len(got) > 2

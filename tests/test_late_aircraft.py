"""Delay that aircraft bring along, on hand-made flights."""

from __future__ import annotations

import datetime as dt

from tarmac.operators.delays import late_aircraft_delay

SCHEMA = ("TailNum string, FlightDate date, UniqueCarrier string, Origin string, Dest string, CRSDepTime int, "
          "DepDelay double, ArrDelay double")
DAY, NEXT = dt.date(2008, 3, 1), dt.date(2008, 3, 2)

# Flights invented for the test.
FLIGHTS = [
    ("N1", DAY, "AA", "QAA", "QBB", 600, 5.0, 30.0),
    ("N1", DAY, "AA", "QAA", "QBB", 600, 5.0, 30.0),  # the same row again
    ("N1", DAY, "AA", "QAA", "QBB", 600, 7.0, 40.0),  # as late a departure, a later arrival
    ("N1", DAY, "BB", "QBB", "QAA", 900, 50.0, -3.0),
    ("N1", DAY, "BB", "QBB", "QCC", 600, 8.0, 1.0),  # leaves when the others do
    ("N1", DAY, "AA", "QAA", "QBB", 1200, 20.0, 2.0),
    ("N1", NEXT, "BB", "QBB", "QAA", 900, -4.0, 0.0),  # nothing came that day
    ("N2", DAY, "AA", "QAA", "QDD", 700, None, 25.0),  # not counted, but it arrives
    ("N2", DAY, "CC", "QDD", "QAA", 900, 10.0, None),  # counted, but its delay is unknown on arrival
    ("N2", DAY, "CC", "QAA", "QDD", 1100, 6.0, 6.0),
    *[(tail, DAY, "DD", *leg) for tail in (None, "", "-N3") for leg in (("QEE", "QFF", 600, 9.0, 9.0), ("QFF", "QEE", 900, 9.0, 9.0))],
]


def test_inherited_delay_of_odd_rows(spark):
    got = {tuple(r) for r in late_aircraft_delay(spark.createDataFrame(FLIGHTS, SCHEMA)).collect()}
    assert got == {
        ("QAA", "AA", 4, 1, 37.0, 0.0),
        ("QBB", "BB", 3, 1, 58.0, 40.0),
        ("QDD", "CC", 1, 1, 10.0, 10.0),
        ("QAA", "CC", 1, 0, 6.0, 0.0),
        ("QEE", "DD", 3, 0, 27.0, 0.0),
        ("QFF", "DD", 3, 0, 27.0, 0.0),
    }
    assert late_aircraft_delay(spark.createDataFrame([], SCHEMA)).count() == 0


def test_each_flight_is_shuffled_once(spark):
    plan = late_aircraft_delay(spark.createDataFrame(FLIGHTS, SCHEMA))._jdf.queryExecution().executedPlan().toString()
    dealt = plan.index("Exchange hashpartitioning(aircraft")
    assert plan.index("Generate inline") < dealt  # flights become events above the shuffle
    assert plan.count("Exchange hashpartitioning") == 2
    assert "REPARTITION_BY_NUM" in plan[dealt:].splitlines()[0]  # not merged before rows double

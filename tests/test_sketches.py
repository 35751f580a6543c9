"""Bounded-memory estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import numpy as np

from tarmac.operators import delays as dl
from tarmac.plans import questions


def test_approx_route_count(spark, sf001, odd):
    for root in (sf001, odd):
        exact = questions.route_count(spark, root).first().routes
        est = questions.approx_route_count(spark, root).first().routes
        assert abs(est - exact) <= 0.02 * exact


def test_approx_route_count_ignores_order_and_repeats(spark, sf001):
    flights = questions.flights(spark, sf001)
    once = dl.approx_route_count(flights).first().routes
    twice = dl.approx_route_count(flights.unionByName(flights).repartition(5)).first().routes
    assert once == twice


def test_approx_quantiles(spark, sf001):
    flights = questions.flights(spark, sf001)
    by_carrier = {}
    for r in flights.select("UniqueCarrier", "ArrDelay").collect():
        by_carrier.setdefault(r.UniqueCarrier, []).append(r.ArrDelay)
    for r in questions.approx_arrival_delay_quantiles(spark, sf001).collect():
        values = np.sort(np.array(by_carrier[r.UniqueCarrier]))
        n = len(values)
        assert r.p50 <= r.p90 <= r.p99
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert est in set(values)
            lo = np.searchsorted(values, est, side="left") + 1
            hi = np.searchsorted(values, est, side="right")
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_popular_airports(spark, sf001):
    pop = {r.Airport: r.Movements for r in questions.airport_popularity(spark, sf001).collect()}
    top = questions.approx_popular_airports(spark, sf001).collect()
    kth = sorted(pop.values(), reverse=True)[9]
    assert len(top) == 10 and len({r.Airport for r in top}) == 10
    for r in top:
        assert abs(r.Movements - pop[r.Airport]) <= 0.01 * pop[r.Airport]
        assert pop[r.Airport] >= 0.99 * kth

"""Distribution operators on a small vector with known answers, on edge
cases, and against a direct NumPy computation on real popularity counts."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.operators import distribution as ds
from tarmac.plans import questions

SMALL = [1, 2, 2, 4, 8, 16, 64]


@pytest.fixture()
def small(spark):
    return spark.createDataFrame([(f"A{i}", v) for i, v in enumerate(SMALL)], "Airport string, Movements bigint")


def test_empirical_ccdf(small):
    rows = ds.empirical_ccdf(small, "Movements").orderBy("position").collect()
    assert [r.Movements for r in rows] == sorted(SMALL, reverse=True)
    assert [r.ccdf for r in rows] == pytest.approx([i / 7 for i in range(7)])


def test_loglog_ccdf(small):
    rows = ds.loglog_ccdf(small, "Movements").orderBy("position").collect()
    assert [r.Movements for r in rows] == sorted(SMALL)
    assert rows[-1].log_p is None
    assert rows[1].log_p == pytest.approx(math.log10(1 - 1 / 6))
    assert rows[3].log_x == pytest.approx(math.log10(4))


def test_kernel_density(small):
    rows = {r.point: r for r in ds.kernel_density(small, "Movements", 300).collect()}
    assert len(rows) == 300
    assert rows[0].x == 1 and rows[299].x == pytest.approx(64)
    assert rows[0].density == pytest.approx(0.020365, abs=5e-7)
    assert rows[299].density == pytest.approx(0.003741, abs=5e-7)


def test_fits(small):
    ln = ds.fit_lognormal(small, "Movements").collect()[0]
    assert math.log(ln.scale) == pytest.approx(1.683357, abs=1e-6)
    assert ln.shape == pytest.approx(1.328506, abs=1e-6) and ln.loc == 0
    pw = ds.fit_power_function(small, "Movements").collect()[0]
    assert pw.scale == 64 and pw.a == pytest.approx(0.403955, abs=1e-6)
    pt = ds.fit_pareto_tail(small, "Movements").collect()[0]
    assert pt.xmin == 2 and pt.n_tail == 6
    assert pt.alpha == pytest.approx(1.786925, abs=1e-6)
    assert pt.ks_distance == pytest.approx(0.164089, abs=1e-6)


def test_pareto_tail_ccdf(small):
    rows = ds.pareto_tail_ccdf(small, "Movements").orderBy("Movements").collect()
    assert [r.Movements for r in rows] == [2, 4, 8, 16, 64]
    assert rows[0].empirical == 1.0 and rows[1].empirical == pytest.approx(4 / 6)
    alpha = 1.786925
    assert rows[2].fitted == pytest.approx((8 / 2) ** (1 - alpha), rel=1e-5)


def test_fitted_and_fixed_lognormal(small):
    from statistics import NormalDist

    rows = ds.fitted_ccdf(small, "Movements").orderBy("position").collect()
    shape, scale = 1.328506, math.exp(1.683357)
    for r in rows:
        exact = 1 - NormalDist().cdf(math.log(r.Movements / scale) / shape)
        assert r.lognormal == pytest.approx(exact, abs=1e-6)
        assert r.power == pytest.approx(1 - (r.Movements / 64) ** 0.403955, abs=1e-5)
    fixed = ds.lognormal_ccdf(small, "Movements", "Airport").collect()
    for r in fixed:
        assert r.ccdf == pytest.approx(1 - NormalDist().cdf(math.log(r.Movements) / 0.954), abs=1e-6)


def test_edge_inputs(spark):
    empty = spark.createDataFrame([], "Airport string, Movements bigint")
    assert ds.empirical_ccdf(empty, "Movements").count() == 0
    assert ds.fit_lognormal(empty, "Movements").count() == 0
    assert ds.fit_power_function(empty, "Movements").count() == 0
    assert ds.fit_pareto_tail(empty, "Movements").count() == 0
    assert ds.kernel_density(empty, "Movements").count() == 0
    one = spark.createDataFrame([("A", 5)], "Airport string, Movements bigint")
    assert ds.fit_lognormal(one, "Movements").collect()[0].shape == 0
    assert ds.kernel_density(one, "Movements").count() == 0
    assert ds.fit_pareto_tail(one, "Movements").count() == 0
    assert ds.loglog_ccdf(one, "Movements").collect()[0].log_p is None
    same = spark.createDataFrame([("A", 3), ("B", 3)], "Airport string, Movements bigint")
    assert ds.kernel_density(same, "Movements").count() == 0
    assert ds.fit_power_function(same, "Movements").collect()[0].a is None


def test_positions_with_many_buckets(spark):
    values = [int(v) for v in np.random.default_rng(7).zipf(1.7, 5000) % 100000]
    df = spark.createDataFrame([(v,) for v in values], "Movements bigint")
    rows = ds.empirical_ccdf(df, "Movements").orderBy("position").collect()
    assert [r.Movements for r in rows] == sorted(values, reverse=True)
    ccdf = {r.ArrDelay: r for r in ds.value_ccdf(df.withColumnRenamed("Movements", "ArrDelay"), "ArrDelay").collect()}
    arr = np.array(values)
    for v in list(ccdf)[:50]:
        assert ccdf[v].ccdf == pytest.approx((arr > v).sum() / len(arr))
        assert ccdf[v].flights == (arr == v).sum()


def test_popularity_questions_match_numpy(spark, sf001):
    pop = [r.Movements for r in questions.airport_popularity(spark, sf001).collect()]
    x = np.array(sorted(pop), dtype=float)
    n = len(x)
    h = x.std(ddof=1) * n ** -0.2
    dens = {r.point: r.density for r in questions.kernel_density(spark, sf001).collect()}
    for j in (0, 17, 150, 299):
        g = x.min() + j * (x.max() - x.min()) / 299
        exact = np.exp(-0.5 * ((g - x) / h) ** 2).sum() / (n * h * math.sqrt(2 * math.pi))
        assert dens[j] == pytest.approx(exact, rel=1e-9)
    ln = questions.fit_lognormal(spark, sf001).collect()[0]
    assert ln.shape == pytest.approx(np.log(x).std(), rel=1e-9)
    free = questions.fit_lognormal_free_loc(spark, sf001).collect()[0]
    assert free.loc < x.min()
    pf = questions.fit_power_function_free_loc(spark, sf001).collect()[0]
    assert pf.scale == pytest.approx(x.max() - pf.loc)
    tail = questions.fit_pareto_tail(spark, sf001).collect()[0]
    # Brute force over every candidate cut-off.
    best = None
    for xm in sorted(set(x[x < x.max()])):
        t = x[x >= xm]
        m = len(t)
        a = 1 + m / np.log(t / xm).sum()
        d = max(abs((t < v).sum() / m - (1 - (v / xm) ** (1 - a))) for v in set(t))
        if best is None or d < best[0]:
            best = (d, xm, a, m)
    assert (tail.xmin, tail.n_tail) == (best[1], best[3])
    assert tail.alpha == pytest.approx(best[2]) and tail.ks_distance == pytest.approx(best[0])


def test_free_location_is_found(spark):
    # Quantiles of a log-normal law moved by 1000, and of a power-function law moved by 500.
    from statistics import NormalDist

    share = [(i + 0.5) / 400 for i in range(400)]
    moved = spark.createDataFrame([(1000 + math.exp(5 + 0.8 * NormalDist().inv_cdf(p)), 500 + 1000 * p ** 0.5) for p in share], "x double, y double")
    for column, fit, true, width in (("x", ds.fit_lognormal_free_loc, 1000, 15), ("y", ds.fit_power_function_free_loc, 500, 60)):
        found = fit(moved, column).first()
        assert abs(found["loc"] - true) < width and found.ks_distance < 0.03
        assert fit(moved, column, reach=(-20.0, 9.0)).first()["loc"] == pytest.approx(found["loc"], abs=0.01)
        assert fit(moved.select(F.lit(3).alias(column)), column).count() == 0


def test_free_location_lies_inside_the_search(spark, sf001):
    counts = ds.value_counts(questions.airport_popularity(spark, sf001), "Movements").cache()
    for fit in (ds.fit_lognormal_free_loc_of_counts, ds.fit_power_function_free_loc_of_counts):
        found, wider = fit(counts).first(), fit(counts, reach=(-20.0, 9.0)).first()
        assert wider["loc"] == pytest.approx(found["loc"], rel=1e-3)


def test_few_cut_offs_are_compared_in_full(spark):
    values = spark.range(1, 2001).select(F.floor(5 * F.pow(F.col("id") / 2001, F.lit(-0.7))).cast("long").alias("x"))
    counts = ds.value_counts(values, "x").cache()
    assert ds.pareto_candidates(counts, marks=16).count() < counts.count() / 4
    few, all_marks = ds.pareto_candidates(counts, marks=4), ds.pareto_candidates(counts, marks=5000)
    best = [c.orderBy("ks_distance", "xmin").first() for c in (few, all_marks)]
    assert best[0] == best[1]


def test_arrival_delay_questions(spark, sf001):
    delays = np.array([r.ArrDelay for r in questions.flights(spark, sf001).select("ArrDelay").collect()])
    rows = questions.arrival_delay_ccdf(spark, sf001).collect()
    assert sum(r.flights for r in rows) == len(delays)
    top = max(rows, key=lambda r: r.ArrDelay)
    assert top.ccdf == 0
    for r in rows[:40]:
        assert r.ccdf == pytest.approx((delays > r.ArrDelay).sum() / len(delays))
    dens = {r.point: r for r in questions.arrival_delay_density(spark, sf001).collect()}
    n = len(delays)
    h = delays.std(ddof=1) * n ** -0.2
    g = dens[100].x
    exact = np.exp(-0.5 * ((g - delays) / h) ** 2).sum() / (n * h * math.sqrt(2 * math.pi))
    assert dens[100].density == pytest.approx(exact, rel=1e-9)


def test_positions_of_a_very_frequent_value(spark):
    rows = [(5,)] * 2500 + [(7,)] * 3 + [(1,)]
    df = spark.createDataFrame(rows, "Movements bigint")
    vc = ds.value_counts(df, "Movements")
    pos = ds.cumulative_before(vc, descending=True)
    expanded = ds._expand_positions(pos, chunk=100).collect()
    assert sorted(r.position for r in expanded) == list(range(1, 2505))
    by_value = {}
    for r in expanded:
        by_value.setdefault(r.v, []).append(r.position)
    assert sorted(by_value[7.0]) == [1, 2, 3] and by_value[1.0] == [2504]

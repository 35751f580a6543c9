"""Plan shapes: no Python in analytic questions, filters reach the scan,
partition sizing, and where scratch data goes."""

from __future__ import annotations

import pytest

from tarmac import session
from tarmac.plans import questions

ANALYTIC = ["best_carriers", "worst_carriers", "weekday_ranking", "top_carriers_by_origin",
            "top_destinations_by_origin", "route_arrival_delay", "airport_popularity",
            "itineraries", "find_trips", "best_legs", "cleaning_funnel", "route_count",
            "approx_route_count", "approx_arrival_delay_quantiles", "read_monthly_csv",
            "audit_field_counts", "decode_flight_messages", "message_rejects"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ANALYTIC)
def test_no_python_in_analytic_plans(spark, sf001, name):
    plan = _plan(getattr(questions, name)(spark, sf001))
    for marker in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_flag_filter_reaches_scan(spark, sf001):
    plan = _plan(questions.best_carriers(spark, sf001))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    assert "EqualTo(Cancelled,0.0)" in pushed and "EqualTo(Diverted,0.0)" in pushed


def test_trip_year_reaches_scan(spark, sf001):
    pushed = [line for line in _plan(questions.find_trips(spark, sf001)).splitlines() if "PushedFilters" in line]
    assert any("GreaterThanOrEqual(FlightDate,2008-01-01)" in line for line in pushed)


def test_archive_reader_is_the_python_step(spark, sf001):
    assert "MapInPandas" in _plan(questions.ingest_archives(spark, sf001))


def test_sizing():
    small = session.sizing(1 << 30)
    assert small["spark.sql.shuffle.partitions"] == "200"
    big = session.sizing(100 << 40)
    assert int(big["spark.sql.shuffle.partitions"]) == 100_000
    assert int(session.sizing(1 << 40)["spark.sql.shuffle.partitions"]) == 4096


def test_scratch_folders_live_under_checkpoint_root(spark):
    root = session.checkpoint_root(spark)
    a, b = session.scratch_folder(spark, "x"), session.scratch_folder(spark, "x")
    assert a != b
    assert a.startswith(root.replace("file:", ""))


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master, current=None):
        self.master = master
        self.current = current

    def getCheckpointDir(self):
        return self.current

    def setCheckpointDir(self, folder):
        self.current = folder


class _Session:
    """A stand-in exposing only what checkpoint_root reads."""

    def __init__(self, conf, context):
        self.conf = _Conf(conf)
        self.sparkContext = context


def test_checkpoint_root_rules(tmp_path):
    shared = str(tmp_path / "shared")
    assert session.checkpoint_root(_Session({"spark.checkpoint.dir": shared + "/"}, _Context("yarn"))) == shared
    with pytest.raises(RuntimeError):
        session.checkpoint_root(_Session({}, _Context("yarn")))
    ctx = _Context("local[2]")
    made = session.checkpoint_root(_Session({}, ctx))
    assert ctx.current == made

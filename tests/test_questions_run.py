"""Questions without reference SQL run on the odd tables (nulls, repeated rows
and keys); the others run there in test_questions_vs_sql.  A sample of
questions is checked for the column names it promises."""

from __future__ import annotations

import inspect

import pytest

from tarmac.plans import questions, reference_sql_names

HELPERS = {"flights", "busiest_origins", "busiest_routes"}
NAMES = sorted(
    name for name, fn in vars(questions).items()
    if inspect.isfunction(fn) and fn.__module__ == questions.__name__
    and not name.startswith("_") and name not in HELPERS
)

EXPECTED_COLUMNS = {
    "best_carriers": ["position", "UniqueCarrier", "AvgArrDelay"],
    "top_carriers_by_origin": ["Origin", "UniqueCarrier", "AvgDepDelay", "rank"],
    "audit_field_counts": ["file_path", "header_fields", "fields", "lines"],
    "audit_columns": ["file_path", "position", "column_name", "sample_value", "kept"],
    "cleaning_funnel": ["SourceFile", "rows_read", "rows_completed", "rows_clean"],
    "monthly_carrier_report": ["UniqueCarrier", "month", "scheduled", "cancelled", "diverted", "clean", "avg_arr_delay", "change"],
    "stream_top_carriers": ["Origin", "position", "UniqueCarrier", "AvgDepDelay"],
    "message_rejects": ["topic_partition", "topic_offset", "value", "reason"],
    "fit_pareto_tail": ["xmin", "alpha", "ks_distance", "n_tail"],
    "arrival_delay_ccdf": ["ArrDelay", "flights", "ccdf"],
    "kv_route_export": ["item_key", "avg_delay", "written"],
    "ingest_archives": ["path", "member", "line_no"],
}


WITHOUT_SQL = [n for n in NAMES if n not in set(reference_sql_names())]


def test_every_question_listed():
    assert len(NAMES) >= 62


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_runs_on_odd_tables(spark, odd, name):
    getattr(questions, name)(spark, odd).write.format("noop").mode("overwrite").save()


@pytest.mark.parametrize("name", sorted(EXPECTED_COLUMNS))
def test_column_names(spark, odd, name):
    want = EXPECTED_COLUMNS[name]
    assert getattr(questions, name)(spark, odd).columns[: len(want)] == want

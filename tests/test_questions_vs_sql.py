"""Every question that has reference SQL gives the same rows as DuckDB running
that SQL over the same tables, on regular and on odd data."""

from __future__ import annotations

import pytest

from tarmac.plans import questions, reference_sql, reference_sql_names
from tests.conftest import assert_same_rows, duckdb_rows

NAMES = [n for n in reference_sql_names() if hasattr(questions, n)]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_question_matches_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    df = getattr(questions, name)(spark, root)
    actual = [tuple(r) for r in df.collect()]
    expected = duckdb_rows(root, reference_sql(name))
    assert_same_rows(actual, expected)

"""Every job with an SQL statement of its expected result matches it, on the regular
tables and on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from clientele.plans import expected_sql, jobs
from tests.compare import assert_same_rows, duckdb_result

NAMES = sorted(expected_sql.ORACLES)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_sql(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    actual = getattr(jobs, name)(spark, data_dir)
    expected = duckdb_result(data_dir, expected_sql.ORACLES[name])
    assert_same_rows(actual.toPandas(), expected)

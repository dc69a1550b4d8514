"""Every query with reference SQL returns the rows DuckDB computes from the same tables."""

import pytest

from civicflow.plans import jobs
from civicflow.plans.reference_sql import REFERENCE_SQL

from compare import diff_rows, duckdb_rows


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, sf01, name):
    df = getattr(jobs, name)(spark, sf01)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(sf01, REFERENCE_SQL[name])
    assert diff_rows(df.columns, rows, cols, expected) == []

"""Every query with reference SQL returns exactly what DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from regflow import jobs
from regflow.reference_sql import available, reference_sql

from .helpers import duckdb_rows, spark_rows

JOB_NAMES = {"read_snapshot": "read_snapshot_range"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, tables_root, scale, name):
    folder = str(tables_root / scale)
    job = getattr(jobs, JOB_NAMES.get(name, name))
    result = job(spark, folder)
    columns, expected = duckdb_rows(folder, reference_sql(name))
    assert result.columns == columns
    assert spark_rows(result) == expected

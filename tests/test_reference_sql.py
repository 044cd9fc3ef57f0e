"""Each query with reference SQL returns the same rows as DuckDB running that SQL over the same tables."""

from __future__ import annotations

import pytest

from compare import diff, duckdb_rows, spark_rows
from conftest import data_folder
from priceflow.plans import queries
from priceflow.plans.reference_sql import REFERENCE_SQL

CHECKED = sorted(name for name in REFERENCE_SQL if hasattr(queries, name))


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_query_matches_reference_sql(spark, folder_name, name):
    folder = data_folder(folder_name)
    got = spark_rows(getattr(queries, name)(spark, folder))
    want = duckdb_rows(REFERENCE_SQL[name], folder)
    assert got == want, diff(got, want)

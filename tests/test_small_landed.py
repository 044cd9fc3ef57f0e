"""Queries over a tiny landed folder built by the test, where a late row hides a later update."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from compare import diff, duckdb_rows, spark_rows
from priceflow.plans import queries
from priceflow.plans.reference_sql import REFERENCE_SQL
from priceflow.schemas import (
    CHANGE_HEADER,
    CHECKPOINT_LOG,
    CURRENCY_RESPONSES,
    ITEM_PRICES,
    MANIFEST,
    RATE_RESPONSES,
    RAW_CHANGES,
)

UTC = dt.timezone.utc
A = "aaaaaaaa-0000-0000-0000-000000000001"
B = "bbbbbbbb-0000-0000-0000-000000000002"


def t(day, hour=0):
    return dt.datetime(2025, 3, day, hour, tzinfo=UTC)


@pytest.fixture(scope="module")
def folder(spark):
    # Made-up landed tables for the test.
    root = tempfile.mkdtemp(prefix="landed-", dir="/tmp")
    changes = [
        ("f1", A, "a", "1.00", "NOK", "2025-01-01T00:00:00Z", "2025-03-02T00:00:00Z", "2025-03-02T00:00:05Z"),
        ("f1", B, "b", "2.00", "EUR", "2025-01-01T00:00:00Z", "2025-02-01T00:00:00Z", "2025-03-09T00:00:00Z"),
        ("f2", A, "a2", "3.00", "NOK", "2025-01-01T00:00:00Z", "2025-03-05T00:00:00Z", "2025-03-05T00:00:05Z"),
        ("f3", B, None, "4.00", "EUR", "2025-01-01T00:00:00Z", "2025-03-20T00:00:00Z", "2025-03-20T00:00:05Z"),
    ]
    spark.createDataFrame(changes, RAW_CHANGES).write.parquet(f"{root}/price_changes.parquet")
    manifest = [("f1", t(2, 1), CHANGE_HEADER), ("f2", t(5, 1), CHANGE_HEADER), ("f3", t(20, 1), CHANGE_HEADER),
                ("f0", t(1, 1), None)]
    spark.createDataFrame(manifest, MANIFEST).write.parquet(f"{root}/change_files.parquet")
    stored = [(A, "a0", Decimal("0.50"), "NOK", t(1), t(1), t(1))]
    spark.createDataFrame(stored, ITEM_PRICES).write.parquet(f"{root}/current_prices.parquet")
    log = [(1, "item_prices_ingestion", t(1, 12), t(1, 13)), (2, "other", t(9), t(1, 14))]
    spark.createDataFrame(log, CHECKPOINT_LOG).write.parquet(f"{root}/checkpoint_log.parquet")
    currencies = '{"NOK": {"name": "Krone", "symbol": "kr"}, "EUR": {"name": "Euro", "symbol": null}}'
    spark.createDataFrame([(1, t(1), 200, currencies)], CURRENCY_RESPONSES).write.parquet(
        f"{root}/currency_responses.parquet"
    )
    rates = [(1, "EUR", t(1), 200, '{"rates": {"NOK": 11.505, "EUR": 1}}'),
             (1, "NOK", t(1), 200, '{"rates": {"NOK": 1, "EUR": 0.0869}}')]
    spark.createDataFrame(rates, RATE_RESPONSES).write.parquet(f"{root}/rate_responses.parquet")
    return root


def test_late_row_hides_later_update(spark, folder):
    rows = {r["id"]: r for r in queries.updates_lost_to_late_rows(spark, folder).collect()}
    assert set(rows) == {A}
    assert rows[A]["price_default"] == Decimal("1.00")
    assert rows[A]["price_admitted"] == Decimal("3.00")


def test_report_shows_skip_and_failure(spark, folder):
    report = {r["file_name"]: r for r in queries.ingest_file_report(spark, folder).collect()}
    assert report["f0"]["outcome"] == "skipped" and report["f0"]["rows"] == 0
    assert report["f1"]["outcome"] == "applied" and report["f1"]["late"] == 1
    assert report["f1"]["updated"] == 1 and report["f1"]["inserted"] == 0
    assert report["f2"]["outcome"] == "skipped"
    assert report["f3"]["outcome"] == "failed" and report["f3"]["late"] is None
    failure = [(r["reason"], r["rows"]) for r in queries.first_failing_file(spark, folder).collect()]
    assert failure == [("missing", 1)]


@pytest.mark.parametrize("name", sorted(n for n in REFERENCE_SQL if hasattr(queries, n)))
def test_small_folder_matches_reference_sql(spark, folder, name):
    got = spark_rows(getattr(queries, name)(spark, folder))
    want = duckdb_rows(REFERENCE_SQL[name], folder)
    assert got == want, diff(got, want)

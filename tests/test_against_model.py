"""The Spark jobs against the row-by-row model, over the landed test tables."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import model
from conftest import data_folder
from priceflow.operators.checkpoints import checkpoint_value
from priceflow.operators.ingest import ADVANCE_ADMITTED, ADVANCE_ALL, ingest, order_by_name
from priceflow.operators.refresh import Refresh
from priceflow.sources.landed import Landed


def _records(folder: str, name: str) -> list[dict]:
    rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    for r in rows:
        for k, v in r.items():
            if isinstance(v, dt.datetime) and v.tzinfo is None:
                r[k] = v.replace(tzinfo=dt.timezone.utc)
    return rows


def _utc(v):
    return v.replace(tzinfo=dt.timezone.utc) if isinstance(v, dt.datetime) and v.tzinfo is None else v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def landed_case(request, spark):
    folder = data_folder(request.param)
    return folder, Landed(spark, folder)


@pytest.mark.parametrize("advance", [ADVANCE_ALL, ADVANCE_ADMITTED])
def test_ingest_matches_file_by_file_model(landed_case, advance):
    folder, landed = landed_case
    log = _records(folder, "checkpoint_log")
    cp = model.checkpoint_in_force(log)
    table, report, late, outcomes = model.ingest(
        _records(folder, "price_changes"),
        _records(folder, "change_files"),
        _records(folder, "current_prices"),
        cp,
        advance_from=advance,
    )
    assert checkpoint_value(landed.checkpoint_log()) == cp
    result = ingest(
        landed.price_changes(), order_by_name(landed.change_files()), landed.current_prices(), cp, advance
    )
    got = {r["id"]: {k: _utc(v) for k, v in r.asDict().items()} for r in result.table.collect()}
    assert len(got) == len(table)
    assert got == table

    got_report = {r["file_name"]: r.asDict() for r in result.report.collect()}
    for entry in report:
        row = got_report[entry["file_name"]]
        assert row["outcome"] == entry["outcome"], entry["file_name"]
        assert row["rows"] == entry["rows"]
        assert _utc(row["checkpoint_before"]) == entry["checkpoint_before"]
        assert _utc(row["checkpoint_after"]) == entry["checkpoint_after"]
        for k in ("late", "admitted", "inserted", "updated", "kept"):
            assert row[k] == entry.get(k), (entry["file_name"], k)

    assert result.late.count() == len(late)
    got_outcomes = sorted((r["file_name"], r["id"], r["outcome"]) for r in result.admitted_changes.collect())
    assert got_outcomes == sorted(outcomes)


def test_refresh_matches_model(landed_case):
    folder, landed = landed_case
    currencies, rates, valid_rows, rejects, outcomes = model.refresh(
        _records(folder, "currency_responses"), _records(folder, "rate_responses")
    )
    r = Refresh(landed.currency_responses(), landed.rate_responses())
    got_currencies = {row["code"]: (row["name"], row["symbol"]) for row in r.currencies.collect()}
    assert got_currencies == currencies
    got_rates = {(row["base_currency"], row["target_currency"]): row["exchange_rate"] for row in r.rates.collect()}
    assert got_rates == rates
    assert r.valid_rates.count() == len(valid_rows)
    got_rejects = sorted(
        (row["refresh_id"], row["base_currency"], row["target_currency"], row["reason"])
        for row in r.rate_rejects.collect()
    )
    assert got_rejects == sorted(rejects)
    got_outcomes = {
        row["refresh_id"]: row["rate_outcome"] for row in r.refresh_log.filter(F.col("currency_ok")).collect()
    }
    assert got_outcomes == outcomes


def test_shuffle_path_beyond_broadcast_limit_matches_model(landed_case):
    folder, landed = landed_case
    cp = model.checkpoint_in_force(_records(folder, "checkpoint_log"))
    table, _, _, outcomes = model.ingest(
        _records(folder, "price_changes"), _records(folder, "change_files"), _records(folder, "current_prices"), cp
    )
    result = ingest(
        landed.price_changes(), order_by_name(landed.change_files()), landed.current_prices(), cp,
        max_broadcast_rows=0,
    )
    plan = result.table._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin LeftAnti" not in plan
    got = {r["id"]: {k: _utc(v) for k, v in r.asDict().items()} for r in result.table.collect()}
    assert got == table
    got_outcomes = sorted((r["file_name"], r["id"], r["outcome"]) for r in result.admitted_changes.collect())
    assert got_outcomes == sorted(outcomes)

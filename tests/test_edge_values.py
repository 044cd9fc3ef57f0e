"""Values and files that would be lost or misread without an error. All inputs are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from priceflow.functions.conform import instant_of, item_id, price_of
from priceflow.functions.json_numbers import member_entries_of
from priceflow.operators.ingest import order_by_list, order_by_name, plan_files
from priceflow.operators.changes import conform
from priceflow.operators.merge import compact_newest
from priceflow.operators.reference import currency_documents
from priceflow.schemas import CHANGE_COLUMNS, ITEM_COLUMNS, ITEM_PRICES
from priceflow.sources.change_files import read_change_folder

ID = "0a000000-0000-4000-8000-000000000001"
HEADER = ",".join(CHANGE_COLUMNS)
STAMP = "2025-03-02T00:00:00Z"
START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def test_line_break_at_the_end_is_not_part_of_a_value(spark):
    rows = spark.createDataFrame([(ID + "\n", STAMP + "\n")], "id string, stamp string")
    assert rows.select(item_id("id"), instant_of("stamp")).first() == (None, None)


@pytest.mark.parametrize(("text", "price"), [("1e-30000000", 0), ("1e30000000", None), ("0e99999", 0), ("12.345", 12.35)])
def test_exponents_of_any_size_are_decided_at_once(spark, text, price):
    found = spark.createDataFrame([(text,)], "price string").select(price_of("price")).first()[0]
    assert (None if found is None else float(found)) == price


def test_line_with_an_extra_field_fails_its_file(spark, tmp_path):
    fields = f"{ID},Cup,10.00,NOK,{STAMP},{STAMP},{STAMP}"
    (tmp_path / "a.csv").write_text(f"{HEADER}\n{fields},extra\n")
    (tmp_path / "b.csv").write_text(f"{HEADER}\n{fields}\n")
    landed = read_change_folder(spark, str(tmp_path))
    plan = plan_files(conform(landed.rows), order_by_name(landed.manifest), START)
    assert [r["outcome"] for r in plan.orderBy("file_seq").collect()] == ["failed", "not_run"]


def test_latest_instant_survives_next_to_an_empty_file(spark, tmp_path):
    last = "9999-12-31T23:59:59.999999Z"
    (tmp_path / "a.csv").write_text(f"{HEADER}\n")
    (tmp_path / "b.csv").write_text(f"{HEADER}\n{ID},Cup,10.00,NOK,{STAMP},{STAMP},{last}\n")
    landed = read_change_folder(spark, str(tmp_path))
    plan = plan_files(conform(landed.rows), order_by_name(landed.manifest), START)
    after = plan.where("outcome = 'applied'").select(F.unix_micros("checkpoint_after")).first()[0]
    assert after == 253402300799999999


def test_compaction_needs_no_manifest(spark):
    at = dt.datetime(2025, 3, 1)
    stored = spark.createDataFrame([], ITEM_PRICES)
    incoming = spark.createDataFrame([(ID, "Cup", Decimal("10.00"), "NOK", at, at, at)], ITEM_PRICES).withColumn("_source", F.lit("unlisted.csv"))
    order = [-F.unix_micros("system_timestamp"), F.col("_source")]
    assert compact_newest(stored, incoming, "id", ITEM_COLUMNS, order).count() == 1


def test_currency_body_is_one_object_alone(spark):
    good = '{"NOK": {"name": "Krone", "symbol": "kr"}}'
    bodies = [(1, good), (2, good + " more"), (3, good + good), (4, good + "," + good), (5, "[]")]
    rows = spark.createDataFrame([(n, None, 200, b) for n, b in bodies], "refresh_id long, fetched_at timestamp, status int, body string")
    assert [r["refresh_id"] for r in currency_documents(rows).where("ok").collect()] == [1]


def test_half_a_surrogate_pair_fails_only_its_answer():
    assert member_entries_of('{"rates": {"\\ud800": 1}}', "rates") == (False, None)


def test_file_listed_twice_has_one_plan_row_for_each_time(spark):
    manifest = spark.createDataFrame([("a.csv", None, None)], "file_name string, landed_at timestamp, header string")
    ordered, _ = order_by_list(manifest, ["a.csv", "a.csv"])
    rows = spark.createDataFrame([], ", ".join(f"{c} string" for c in ("file_name", *CHANGE_COLUMNS)))
    assert plan_files(conform(rows), ordered, START).count() == 2

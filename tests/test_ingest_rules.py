"""Ingest rules on small hand-built change files, including odd rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import model
from priceflow.operators.changes import typed_changes
from priceflow.operators.ingest import ADVANCE_ADMITTED, ingest, order_by_name
from priceflow.schemas import CHANGE_HEADER, ITEM_PRICES, MANIFEST, RAW_CHANGES

UTC = dt.timezone.utc
CP = dt.datetime(2025, 3, 1, 0, 0, tzinfo=UTC)

A = "aaaaaaaa-0000-0000-0000-000000000001"
B = "bbbbbbbb-0000-0000-0000-000000000002"
C = "cccccccc-0000-0000-0000-000000000003"


# Change rows in these tests are made up for the tests.


def stamp(minutes: int, offset: str = "Z") -> str:
    t = CP + dt.timedelta(minutes=minutes)
    if offset == "Z":
        return t.strftime("%Y-%m-%dT%H:%M:%SZ")
    hours = int(offset[1:3])
    sign = 1 if offset[0] == "+" else -1
    local = t + dt.timedelta(hours=sign * hours)
    return local.strftime("%Y-%m-%dT%H:%M:%S") + offset


def change(file, id_, price="10.00", u=10, s=11, item="thing", currency="NOK", created=-100):
    return (
        file,
        id_,
        item,
        price,
        currency,
        stamp(created) if isinstance(created, int) else created,
        stamp(u) if isinstance(u, int) else u,
        stamp(s) if isinstance(s, int) else s,
    )


def run(spark, rows, files, stored=(), cp=CP, advance="all"):
    raw = spark.createDataFrame(list(rows), RAW_CHANGES)
    manifest = spark.createDataFrame(
        [(f, None, h) for f, h in files], MANIFEST
    )
    stored_df = spark.createDataFrame(list(stored), ITEM_PRICES)
    return ingest(raw, order_by_name(manifest), stored_df, cp, advance)


def outcomes(result):
    return {r["file_name"]: r["outcome"] for r in result.files.collect()}


def table(result):
    return {r["id"]: r.asDict() for r in result.table.collect()}


def test_typed_values(spark):
    rows = [
        ("f", "AAAAAAAA-0000-0000-0000-00000000000A", "x", " 1.005 ", "nok", "2025-03-01T01:00:00+01:00",
         "2025-03-01T00:00:00Z", "2025-03-01T02:00:00.123456+02:00"),
        ("f", "not-an-id", None, "100000000", "EUR", "2025-03-01T00:00:00", "2025-02-30T00:00:00Z", None),
        ("f", None, "", "-1.005", "EUR", "x", "2025-03-01T00:00:00+00:00", "2025-03-01T00:00:00Z"),
        ("f", A, "y", "1.5e2", "EUR", "2025-03-01T00:00:00Z", "2025-03-01T00:00:00Z", "2025-03-01T00:00:00Z"),
        ("f", A, "y", "12,50", "EUR", "2025-03-01T00:00:00Z", "2025-03-01T00:00:00Z", "2025-03-01T00:00:00Z"),
        ("f", A, "y", "99999999.995", "EUR", "2025-03-01T00:00:00Z", "2025-03-01T00:00:00Z", "2025-03-01T00:00:00Z"),
    ]
    got = typed_changes(spark.createDataFrame(rows, RAW_CHANGES)).collect()
    first, second, third, fourth, fifth, sixth = got
    assert first["id"] == "aaaaaaaa-0000-0000-0000-00000000000a"
    assert first["price"] == Decimal("1.01")
    assert first["currency"] == "nok"
    assert first["created_at"] == dt.datetime(2025, 3, 1, 0, 0)
    assert first["system_timestamp"] == dt.datetime(2025, 3, 1, 0, 0, 0, 123456)
    assert first["problems"] == []
    assert second["id"] is None and second["price"] is None
    assert second["problems"] == [
        "bad_created_at", "bad_id", "bad_price", "bad_updated_at", "missing_item", "missing_system_timestamp"
    ]
    assert third["item"] == "" and third["price"] == Decimal("-1.01")
    assert third["problems"] == ["bad_created_at", "missing_id"]
    assert fourth["price"] == Decimal("150.00")
    assert fifth["problems"] == ["bad_price"]
    assert sixth["problems"] == ["bad_price"]


def test_admission_is_strictly_after_checkpoint(spark):
    rows = [change("f1", A, u=0, s=5), change("f1", B, u=1, s=2), change("f1", C, u=None, s=3)]
    result = run(spark, rows, [("f1", CHANGE_HEADER)])
    assert set(table(result)) == {B}
    assert result.late.count() == 2


def test_header_only_and_empty_files_change_nothing(spark):
    rows = [change("f3", A, u=10, s=20)]
    result = run(spark, rows, [("f1", CHANGE_HEADER), ("f2", None), ("f3", CHANGE_HEADER)])
    assert outcomes(result) == {"f1": "skipped", "f2": "skipped", "f3": "applied"}
    assert result.checkpoints.count() == 1


def test_all_late_file_does_not_move_checkpoint(spark):
    rows = [change("f1", A, u=-5, s=500), change("f2", B, u=10, s=20)]
    result = run(spark, rows, [("f1", CHANGE_HEADER), ("f2", CHANGE_HEADER)])
    files = {r["file_name"]: r for r in result.files.collect()}
    assert files["f1"]["outcome"] == "skipped"
    assert files["f2"]["checkpoint_before"] == CP.replace(tzinfo=None)
    assert set(table(result)) == {B}


def test_late_row_still_advances_checkpoint(spark):
    rows = [
        change("f1", A, u=10, s=20),
        change("f1", B, u=-10, s=1000),
        change("f2", C, u=500, s=510),
    ]
    result = run(spark, rows, [("f1", CHANGE_HEADER), ("f2", CHANGE_HEADER)])
    assert set(table(result)) == {A}
    assert outcomes(result)["f2"] == "skipped"
    admitted = run(spark, rows, [("f1", CHANGE_HEADER), ("f2", CHANGE_HEADER)], advance=ADVANCE_ADMITTED)
    assert set(table(admitted)) == {A, C}


def test_version_guard(spark):
    stored = [
        (A, "old", Decimal("1.00"), "NOK", CP, CP, CP + dt.timedelta(minutes=50)),
        (B, "old", Decimal("1.00"), "NOK", CP, CP, CP + dt.timedelta(minutes=50)),
        (C, "old", Decimal("1.00"), "NOK", CP, CP, CP + dt.timedelta(minutes=50)),
    ]
    rows = [
        change("f1", A, price="2.00", u=10, s=60, created=-1),
        change("f1", B, price="3.00", u=10, s=50),
        change("f1", C, price="4.00", u=10, s=40),
    ]
    result = run(spark, rows, [("f1", CHANGE_HEADER)], stored=stored)
    t = table(result)
    assert t[A]["price"] == Decimal("2.00") and t[A]["created_at"] == (CP - dt.timedelta(minutes=1)).replace(tzinfo=None)
    assert t[B]["price"] == Decimal("1.00")
    assert t[C]["price"] == Decimal("1.00")
    got = {r["id"]: r["outcome"] for r in result.admitted_changes.collect()}
    assert got == {A: "updated", B: "kept", C: "kept"}


def test_duplicate_ids_fail_only_when_both_admitted(spark):
    both = [change("f1", A, u=10, s=11), change("f1", A.upper(), u=12, s=13)]
    result = run(spark, both, [("f1", CHANGE_HEADER)])
    assert outcomes(result) == {"f1": "failed"}
    assert {(r["reason"], r["rows"]) for r in result.failure.collect()} == {("duplicate", 2)}
    one_late = [change("f1", A, u=-10, s=11), change("f1", A, u=12, s=13)]
    assert outcomes(run(spark, one_late, [("f1", CHANGE_HEADER)])) == {"f1": "applied"}


def test_first_failure_stops_the_run(spark):
    rows = [
        change("f1", A, u=10, s=11),
        change("f2", B, u=20, s=21, item=None),
        change("f3", C, u=30, s=31),
    ]
    result = run(spark, rows, [("f1", CHANGE_HEADER), ("f2", CHANGE_HEADER), ("f3", CHANGE_HEADER)])
    assert outcomes(result) == {"f1": "applied", "f2": "failed", "f3": "not_run"}
    assert set(table(result)) == {A}
    assert {(r["reason"], r["rows"]) for r in result.failure.collect()} == {("missing", 1)}


def test_bad_header_and_bad_stamp_fail_the_file(spark):
    swapped = "id,item,currency,price,created_at,updated_at,system_timestamp"
    rows = [change("f1", A, u=10, s=11), change("f2", B, u=-100, s="2025-03-01T00:00:00")]
    result = run(spark, rows, [("f1", swapped), ("f2", CHANGE_HEADER)])
    assert outcomes(result) == {"f1": "failed", "f2": "not_run"}
    assert {r["reason"] for r in result.failure.collect()} == {"header"}
    result = run(spark, rows, [("f2", CHANGE_HEADER)])
    assert {(r["reason"], r["rows"]) for r in result.failure.collect()} == {("timestamp", 1)}


def test_offsets_compare_as_instants(spark):
    rows = [
        change("f1", A, u=stamp(10, "+01:00"), s=stamp(11, "+02:00")),
        change("f1", B, u=stamp(-10, "+02:00"), s=stamp(12, "-03:00")),
    ]
    result = run(spark, rows, [("f1", CHANGE_HEADER)])
    assert set(table(result)) == {A}
    after = result.files.collect()[0]["checkpoint_after"]
    assert after == (CP + dt.timedelta(minutes=12)).replace(tzinfo=None)


def test_replay_changes_nothing(spark):
    rows = [change("f1", A, u=10, s=11), change("f2", B, u=20, s=21)]
    files = [("f1", CHANGE_HEADER), ("f2", CHANGE_HEADER)]
    first = run(spark, rows, files)
    stored = [tuple(r[c] for c in ITEM_PRICES.fieldNames()) for r in first.table.collect()]
    stored = [(*r[:4], *[v.replace(tzinfo=UTC) for v in r[4:]]) for r in stored]
    cp = first.files.orderBy("file_seq").collect()[-1]["checkpoint_after"].replace(tzinfo=UTC)
    second = run(spark, rows, files, stored=stored, cp=cp)
    assert table(second) == table(first)
    assert set(outcomes(second).values()) == {"skipped"}


stamps = st.integers(min_value=-20, max_value=60)


@st.composite
def scenarios(draw):
    ids = [A, B, C]
    files = []
    rows = []
    for f in range(draw(st.integers(1, 4))):
        name = f"f{f}"
        header = draw(st.sampled_from([CHANGE_HEADER] * 6 + [None, "id,item"]))
        files.append((name, header))
        if header is None:
            continue
        for _ in range(draw(st.integers(0, 4))):
            u = draw(stamps)
            rows.append(change(name, draw(st.sampled_from(ids)), price=draw(st.sampled_from(["1.00", "2.50", "x"])),
                               u=u, s=u + draw(st.integers(-5, 30))))
    return rows, files


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(scenarios(), st.sampled_from(["all", "admitted"]))
def test_one_pass_equals_file_by_file(spark, case, advance):
    rows, files = case
    result = run(spark, rows, files, advance=advance)
    raw = [dict(zip(RAW_CHANGES.fieldNames(), r)) for r in rows]
    manifest = [{"file_name": f, "header": h} for f, h in files]
    expected, report, _, _ = model.ingest(raw, manifest, [], CP, advance_from=advance)
    got = {k: {c: (v.replace(tzinfo=UTC) if isinstance(v, dt.datetime) else v) for c, v in r.items()}
           for k, r in table(result).items()}
    assert got == expected
    assert result.table.count() == len(got), "one row per id"
    assert outcomes(result) == {e["file_name"]: e["outcome"] for e in report}


@pytest.mark.parametrize("advance", ["all", "admitted"])
def test_checkpoint_never_falls(spark, advance):
    rows = [change("f1", A, u=10, s=500), change("f2", B, u=600, s=20), change("f3", C, u=700, s=710)]
    result = run(spark, rows, [("f1", CHANGE_HEADER), ("f2", CHANGE_HEADER), ("f3", CHANGE_HEADER)], advance=advance)
    marks = [r["last_system_timestamp"] for r in result.checkpoints.orderBy("seq").collect()]
    assert marks == sorted(marks)


stored_versions = st.lists(
    st.tuples(st.sampled_from([A, B, C]), st.integers(-30, 70)), max_size=3, unique_by=lambda x: x[0]
)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(scenarios(), stored_versions, st.sampled_from(["all", "admitted"]))
def test_one_pass_equals_file_by_file_over_a_stored_table(spark, case, stored, advance):
    rows, files = case
    stored_rows = [(i, "stored", Decimal("9.99"), "NOK", CP, CP, CP + dt.timedelta(minutes=m)) for i, m in stored]
    result = run(spark, rows, files, stored=stored_rows, advance=advance)
    raw = [dict(zip(RAW_CHANGES.fieldNames(), r)) for r in rows]
    manifest = [{"file_name": f, "header": h} for f, h in files]
    as_dicts = [dict(zip(ITEM_PRICES.fieldNames(), r)) for r in stored_rows]
    expected, _, _, merged = model.ingest(raw, manifest, as_dicts, CP, advance_from=advance)
    got = {k: {c: (v.replace(tzinfo=UTC) if isinstance(v, dt.datetime) else v) for c, v in r.items()}
           for k, r in table(result).items()}
    assert got == expected
    got_merged = sorted((r["file_name"], r["id"], r["outcome"]) for r in result.admitted_changes.collect())
    assert got_merged == sorted(merged)

"""CSV snapshots, the landing-folder reader, the table store and the streaming ingest."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from priceflow.operators.ingest import ingest
from priceflow.schemas import CHANGE_HEADER
from priceflow.sources.change_files import read_change_folder

UTC = dt.timezone.utc


def scratch() -> str:
    return tempfile.mkdtemp(prefix="priceflow-io-", dir="/tmp")


def _write(path: str, text: str, mtime: float) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    os.utime(path, (mtime, mtime))


def _landing() -> str:
    # Made-up change files for the test.
    root = scratch() + "/landing"
    base = dt.datetime(2025, 3, 1, tzinfo=UTC).timestamp()
    _write(f"{root}/in/c2.csv", CHANGE_HEADER + "\n"
           'bbbbbbbb-0000-0000-0000-000000000002,"two, with comma",2.00,NOK,'
           "2025-01-01T00:00:00Z,2025-03-01T02:00:00Z,2025-03-01T02:00:01Z\n", base + 20)
    _write(f"{root}/in/c1.csv", CHANGE_HEADER + "\n"
           'aaaaaaaa-0000-0000-0000-000000000001,"line\nbreak ""q""",1.00,NOK,'
           "2025-01-01T00:00:00Z,2025-03-01T01:00:00Z,2025-03-01T01:00:01Z\n"
           'cccccccc-0000-0000-0000-000000000003,"",,EUR,'
           "2025-01-01T00:00:00Z,,2025-02-01T01:00:01Z\n", base + 10)
    _write(f"{root}/in/c3.csv", CHANGE_HEADER + "\n", base + 30)
    _write(f"{root}/in/c4.csv", "", base + 40)
    return root


def test_change_folder_read_keeps_text_and_headers(spark):
    landed = read_change_folder(spark, _landing())
    rows = {r["id"]: r for r in landed.rows.collect()}
    assert rows["aaaaaaaa-0000-0000-0000-000000000001"]["item"] == 'line\nbreak "q"'
    assert rows["cccccccc-0000-0000-0000-000000000003"]["item"] == ""
    assert rows["cccccccc-0000-0000-0000-000000000003"]["price"] is None
    assert rows["bbbbbbbb-0000-0000-0000-000000000002"]["file_name"] == "in/c2.csv"
    manifest = {r["file_name"]: r["header"] for r in landed.manifest.collect()}
    assert manifest == {"in/c1.csv": CHANGE_HEADER, "in/c2.csv": CHANGE_HEADER, "in/c3.csv": CHANGE_HEADER,
                        "in/c4.csv": None}


def test_explicit_file_list_reads_listed_files_and_reports_missing(spark):
    from priceflow.operators.ingest import order_by_list

    names = ["in/c2.csv", "in/missing.csv", "in/c1.csv"]
    landed = read_change_folder(spark, _landing(), files=names)
    assert landed.missing == ["in/missing.csv"]
    assert {r["file_name"] for r in landed.rows.collect()} == {"in/c1.csv", "in/c2.csv"}
    ordered, missing = order_by_list(landed.manifest, names)
    assert [r["file_name"] for r in ordered.orderBy("file_seq").collect()] == ["in/c2.csv", "in/c1.csv"]
    assert [r["file_name"] for r in missing.collect()] == ["in/missing.csv"]

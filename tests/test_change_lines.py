"""Change files kept as lines: field counts, headers and which files would fail."""

from __future__ import annotations

import datetime as dt

from priceflow.operators.ingest import fails_alone
from priceflow.schemas import CHANGE_HEADER
from priceflow.sources.change_files import malformed_lines, parse_change_lines, read_change_folder

CHECKPOINT = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
ID = "0000000{}-0000-0000-0000-000000000000"


def line(n, item="pen", price="1.50", updated="2025-03-02T00:00:00Z", stamp="2025-03-02T00:00:00Z"):
    return f"{ID.format(n)},{item},{price},EUR,2025-01-01T00:00:00Z,{updated},{stamp}"


# Made-up files, some deliberately broken.
FILES = {
    "good": [CHANGE_HEADER, line(1), line(2, item='"pen, ""red""\nand blue"'), "", "  \t"],
    "blank first": ["", CHANGE_HEADER, line(1)],
    "header only": [CHANGE_HEADER],
    "no text": [" ", ""],
    "wrong header": ["item," + CHANGE_HEADER, line(1)],
    "comma in item": [CHANGE_HEADER, line(1, item="pen, red")],
    "late comma": [CHANGE_HEADER, line(1) + ",", line(2, updated="2025-02-01T00:00:00Z") + ","],
    "short": [CHANGE_HEADER, line(1), f"{ID.format(2)},pen,1.50"],
    "short but admitted": [CHANGE_HEADER, line(1).rsplit(",", 1)[0]],
    "twice": [CHANGE_HEADER, line(1), line(1)],
    "late twice": [CHANGE_HEADER, *[line(1, updated="2025-02-01T00:00:00Z")] * 2],
    "no offset": [CHANGE_HEADER, line(1, updated="2025-02-01T00:00:00")],
}


def test_lines_are_counted_and_judged(spark):
    lines = [(name, n, text) for name, texts in FILES.items() for n, text in enumerate(texts)]
    rows, manifest = parse_change_lines(spark.createDataFrame(lines[::-1], "file_name string, line_id long, line string"))
    fields = {}
    for row in rows.collect():
        fields.setdefault(row["file_name"], []).append(row["fields"])
    assert {name: sorted(counts) for name, counts in fields.items()} == {
        "good": [7, 7], "blank first": [7], "wrong header": [7], "comma in item": [8], "late comma": [8, 8], "short": [3, 7],
        "short but admitted": [6], "twice": [7, 7], "late twice": [7, 7], "no offset": [7],
    }
    assert 'pen, "red"\nand blue' in {row["item"] for row in rows.collect()}
    failing = {row["file_name"]: row["fails"] for row in fails_alone(rows.drop("fields"), manifest, CHECKPOINT).collect()}
    assert failing == {
        "good": False, "blank first": False, "header only": False, "no text": False, "wrong header": True, "comma in item": True,
        "late comma": True, "short": False, "short but admitted": True, "twice": True, "late twice": False, "no offset": True,
    }


def test_files_and_their_lines_give_the_same_rows(spark, tmp_path):
    names = ["good", "comma in item", "short", "short but admitted"]
    for name in names:
        (tmp_path / name).write_text("".join(text + "\n" for text in FILES[name] if text.strip()), encoding="utf-8")
    lines = [(name, n, text) for name in names for n, text in enumerate(FILES[name])]
    rows, _ = parse_change_lines(spark.createDataFrame(lines, "file_name string, line_id long, line string"))
    read = read_change_folder(spark, str(tmp_path)).rows
    assert sorted(map(str, read.collect())) == sorted(map(str, rows.drop("fields").collect()))


def test_malformed_lines_are_shown_as_they_landed(spark):
    lines = [(name, n, text) for name, texts in FILES.items() for n, text in enumerate(texts)]
    found = malformed_lines(spark.createDataFrame(lines, "file_name string, line_id long, line string"))
    assert sorted(map(tuple, found.collect())) == [
        ("comma in item", 1, 8, line(1, item="pen, red")),
        ("late comma", 1, 8, FILES["late comma"][1]),
        ("late comma", 2, 8, FILES["late comma"][2]),
        ("short", 2, 3, FILES["short"][2]),
        ("short but admitted", 1, 6, FILES["short but admitted"][1]),
    ]

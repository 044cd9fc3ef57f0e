"""Key, required-column and reference checks."""

from __future__ import annotations

from priceflow.operators.quality import duplicate_keys, missing_required, orphans


def test_duplicate_keys_counts_every_copy(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", 1)], "k string, v int")
    assert {(r["k"], r["v"], r["rows"]) for r in duplicate_keys(df, ["k", "v"]).collect()} == {("a", 1, 2)}
    assert {(r["k"], r["rows"]) for r in duplicate_keys(df, ["k"]).collect()} == {("a", 3)}


def test_missing_required(spark):
    df = spark.createDataFrame([("a", "x"), (None, "y"), ("c", None)], "k string, v string")
    assert sorted(r["v"] or "-" for r in missing_required(df, ["k", "v"]).collect()) == ["-", "y"]


def test_orphans_per_reference(spark):
    rates = spark.createDataFrame([("EUR", "NOK"), ("XXX", "NOK"), ("EUR", "YYY"), ("XXX", "YYY")], "b string, t string")
    codes = spark.createDataFrame([("EUR",), ("NOK",)], "code string")
    got = sorted((r["b"], r["t"], r["missing_column"]) for r in orphans(rates, codes, {"b": "code", "t": "code"}).collect())
    assert got == [("EUR", "YYY", "t"), ("XXX", "NOK", "b"), ("XXX", "YYY", "b"), ("XXX", "YYY", "t")]


def test_upsert_overwrites_with_nulls_and_keeps_absent_keys(spark):
    from priceflow.operators.merge import upsert

    target = spark.createDataFrame([("EUR", "Euro", "e"), ("OLD", "Old", "o")], "code string, name string, symbol string")
    source = spark.createDataFrame([("EUR", "euro", None), ("NEW", "New", "n")], "code string, name string, symbol string")
    got = {r["code"]: (r["name"], r["symbol"]) for r in upsert(target, source, ["code"]).collect()}
    assert got == {"EUR": ("euro", None), "OLD": ("Old", "o"), "NEW": ("New", "n")}

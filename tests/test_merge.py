"""Version-guarded upserts: what is broadcast, and which rows stay."""

from __future__ import annotations

from priceflow.operators.merge import split_by_keys, upsert_newer


def test_upsert_broadcasts_no_keys(spark):
    stored = spark.createDataFrame([("a", 1), ("b", 5), ("c", 1), ("c", 2), (None, 1)], "id string, version int")
    incoming = spark.createDataFrame([("a", 2, 1), ("b", 4, 1), ("d", 1, 2)], "id string, version int, seq int")
    merged = upsert_newer(stored, incoming, "id", "version").table
    assert sorted(map(str, map(tuple, merged.collect()))) == sorted(map(str, [("a", 2), ("b", 5), ("c", 1), ("c", 2), ("d", 1), (None, 1)]))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    broadcasts = [line for line in plan.splitlines() if "BroadcastExchange" in line]
    assert broadcasts and not [line for line in broadcasts if "string" in line]


def test_split_by_keys_loses_no_row(spark):
    table = spark.range(20_000).selectExpr("cast(id as string) id")
    maybe, never = split_by_keys(table, spark.range(0, 20_000, 7), "id")
    assert maybe.union(never).distinct().count() == maybe.count() + never.count() == 20_000
    assert never.where("cast(id as int) % 7 = 0").isEmpty()

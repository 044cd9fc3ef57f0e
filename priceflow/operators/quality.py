"""Integrity checks as queries that return the violating rows.

A keyed table declares a key, required columns and references; these checks
find the rows that break them, so a batch can be rejected whole instead of
failing half-way through a write.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.operators.merge import small


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row, with ``rows`` counting them (combined map-side)."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
    )


def missing_required(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with a null in any required column."""
    return df.filter(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns]))


def orphans(df: DataFrame, parent: DataFrame, on: dict[str, str]) -> DataFrame:
    """Rows whose ``child column -> parent column`` reference finds no parent row, per reference.

    Each reference is checked on its own, so a row missing two parents shows in
    both results; the parent key set is broadcast when it passes the size check.
    """
    out = None
    for child_col, parent_col in on.items():
        keys = small(parent.select(F.col(parent_col).alias(child_col)).distinct())
        missing = df.join(keys, child_col, "left_anti").withColumn("missing_column", F.lit(child_col))
        out = missing if out is None else out.unionByName(missing)
    return out

"""Keyed merges: plain upserts and version-guarded upserts.

Parquet tables have no ``MERGE``, so merges are joins and aggregations. The
side that is broadcast is always size-checked first; beyond the limit the same
result comes from a shuffle on the key, where adaptive execution splits
skewed partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Rows up to which a side counts as small enough to broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000

# Rows of a key bitmap, each of 64 bits.
BITMAP_ROWS = 1 << 16


def fits(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; stops counting just past the limit."""
    return df.limit(max_rows + 1).count() <= max_rows


def small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it passes the size check, else unchanged."""
    return F.broadcast(df) if fits(df, max_rows) else df


def upsert(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Insert new keys and overwrite every other column of existing ones, nulls included.

    Keys absent from ``source`` keep their row; nothing is deleted.
    """
    kept = target.join(small(source.select(*keys)), keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def _place(key: Column) -> tuple[Column, Column]:
    """The row of the key bitmap that a key belongs to, and its bit there."""
    hashed = F.xxhash64(key)
    return F.shiftrightunsigned(hashed, 6).bitwiseAND(BITMAP_ROWS - 1), F.call_function("shiftleft", F.lit(1).cast("long"), hashed.bitwiseAND(63).cast("int"))


def split_by_keys(table: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows of ``table`` that may have one of the ``keys``, a few others among them, and the rows that have none.

    Only a bitmap of hashed keys is broadcast, at most about a megabyte however many keys there are.
    """
    row, bit = _place(F.col(key).cast(table.schema[key].dataType))
    bitmap = F.broadcast(keys.select(row.alias("_row"), bit.alias("_bit")).groupBy("_row").agg(F.bit_or("_bit").alias("_bits")))
    row, bit = _place(table[key])
    held = table[key].isNotNull() & (row == bitmap["_row"]) & (bitmap["_bits"].bitwiseAND(bit) != 0)
    return table.join(bitmap, held, "left_semi"), table.join(bitmap, held, "left_anti")


def latest_by(df: DataFrame, keys: list[str], order: list[Column], columns: list[str]) -> DataFrame:
    """Per key, the row with the greatest ``order`` struct.

    A ``max_by`` aggregation is combined map-side, so a key holding a large
    share of the rows never reaches one task whole.
    """
    row = F.struct(*[F.col(c) for c in columns])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(row, F.struct(*order)).alias("_row"))
        .select(*keys, *[F.col("_row." + c).alias(c) for c in columns])
    )


@dataclass
class VersionedMerge:
    """Result of a version-guarded upsert."""

    table: DataFrame
    """The merged table, one row per key."""
    outcomes: DataFrame
    """One row per incoming row: ``seq``, its columns and ``outcome`` (inserted, updated or kept)."""
    touched: DataFrame
    """The distinct keys of the incoming rows: the only keys whose row can differ from the stored one."""


def upsert_newer(
    stored: DataFrame,
    incoming: DataFrame,
    key: str,
    version: str,
    seq: str = "seq",
    carry: list[str] | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    touched_bound: int | None = None,
) -> VersionedMerge:
    """Apply ``incoming`` batches in ``seq`` order; a row replaces the current one only if strictly newer.

    ``incoming`` holds at most one row per (``seq``, ``key``). New keys are
    inserted; a tie keeps the row already there. The final row per key is the
    first version, in ``seq`` order, that holds the greatest ``version``.

    When the touched keys pass the size check, stored rows without one are told
    apart by a broadcast bitmap and are not shuffled; otherwise all stored and
    incoming rows meet in one shuffle on the key. ``touched_bound``, a known
    upper bound on incoming rows, passes the check without counting.
    """
    columns = stored.columns
    carry = list(carry or [])
    carried = [F.lit(None).cast(incoming.schema[c].dataType).alias(c) for c in carry]
    touched = incoming.select(key).distinct()
    if touched_bound is not None and touched_bound <= max_broadcast_rows:
        small_change = True
    else:
        small_change = fits(touched, max_broadcast_rows)
    if small_change:
        stored_touched, untouched = split_by_keys(stored, touched, key)
    else:
        stored_touched = stored
        untouched = None

    versions = stored_touched.select(*columns, *carried, F.lit(0).alias(seq)).unionByName(
        incoming.select(*columns, *carry, F.col(seq).cast("int").alias(seq))
    )
    by_key = Window.partitionBy(key).orderBy(seq)
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    after = by_key.rowsBetween(1, Window.unboundedFollowing)
    ranked = versions.select(
        "*",
        F.max(version).over(before).alias("_prev_max"),
        F.count(F.lit(1)).over(before).alias("_prev_n"),
    ).withColumn(
        "_outcome",
        F.when(F.col(seq) == 0, F.lit("stored"))
        .when(F.col("_prev_n") == 0, F.lit("inserted"))
        .when(F.col(version) > F.col("_prev_max"), F.lit("updated"))
        .otherwise(F.lit("kept")),
    )
    replacing = F.col("_outcome") != F.lit("kept")
    # Stored rows whose key has no incoming row all stay.
    final = ranked.select(
        "*",
        F.max(F.when(replacing, F.lit(1))).over(after).alias("_later_replacement"),
        F.max(seq).over(after).alias("_last_seq"),
    ).filter(replacing & (F.col("_later_replacement").isNull() | (F.col("_last_seq") == 0)))

    table = final.select(*columns)
    if untouched is not None:
        table = untouched.unionByName(table)
    outcomes = ranked.filter(F.col(seq) > 0).select(
        seq, *columns, *carry, F.col("_outcome").alias("outcome")
    )
    return VersionedMerge(table=table, outcomes=outcomes, touched=touched)


def compact_newest(
    stored: DataFrame,
    incoming: DataFrame,
    key: str,
    columns: list[str],
    order: list[Column],
) -> DataFrame:
    """Per key, the row with the smallest ``order`` struct over stored (``_source`` empty) and incoming rows.

    ``order`` is evaluated over the union, where stored rows have an empty
    ``_source``, which sorts first, and incoming rows their own. A ``min_by`` aggregation combines
    rows map-side, so a key repeated across a large share of the feed never
    reaches one task whole; stored keys without incoming rows keep their row.
    """
    union = stored.select(*columns, F.lit("").alias("_source")).unionByName(
        incoming.select(*columns, "_source")
    )
    row = F.struct(*[F.col(c) for c in columns])
    return (
        union.groupBy(key)
        .agg(F.min_by(row, F.struct(*order)).alias("_row"))
        .select(*[F.col("_row." + c).alias(c) for c in columns])
    )

"""Conformance and quality checks over raw change rows.

Raw change rows carry the landed file's name and the seven fields as text,
bound by position. Everything here is a narrow projection or a partially
aggregated ``groupBy``, so hot ids and hot files are combined map-side before
any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from priceflow.functions.conform import problems, typed_columns
from priceflow.schemas import CHANGE_COLUMNS, CHANGE_HEADER

RAW = "raw_"

PROBLEM_NONE = "none"


def conform(raw: DataFrame) -> DataFrame:
    """Raw rows with their text kept as ``raw_<c>`` and typed ``<c>`` columns plus ``problems``.

    Repeats are kept; nothing is thrown for a bad value.
    """
    staged = raw.select(
        "file_name",
        *[F.col(c).alias(RAW + c) for c in CHANGE_COLUMNS],
        *typed_columns(),
    )
    return staged.withColumn("problems", problems(RAW))


def typed_changes(raw: DataFrame) -> DataFrame:
    """One typed row per raw change row, with the sorted names of its problems."""
    return conform(raw).select("file_name", *CHANGE_COLUMNS, "problems")


def has_problem(name: str) -> Column:
    return F.array_contains(F.col("problems"), name)


def bad_stamp() -> Column:
    """A row whose update or version stamp is present but malformed fails its whole file."""
    return has_problem("bad_updated_at") | has_problem("bad_system_timestamp")


def header_ok(header: Column) -> Column:
    """True for the exact expected header, false for another one, null for a zero-byte file."""
    return F.when(header.isNotNull(), header == F.lit(CHANGE_HEADER))


def quality_by_file(typed: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Per file and problem name, how many rows show it; every file also gets a ``none`` row.

    ``files`` optionally lists file names that must get a ``none`` row even without rows.
    """
    exploded = typed.select(
        "file_name",
        F.explode(
            F.when(F.size("problems") == 0, F.array(F.lit(PROBLEM_NONE))).otherwise(F.col("problems"))
        ).alias("problem"),
    )
    counts = exploded.groupBy("file_name", "problem").agg(F.count(F.lit(1)).alias("rows"))
    names = typed.select("file_name").distinct()
    if files is not None:
        names = names.unionByName(files.select("file_name")).distinct()
    zero_none = (
        names.join(counts.filter(F.col("problem") == PROBLEM_NONE), "file_name", "left_anti")
        .select("file_name", F.lit(PROBLEM_NONE).alias("problem"), F.lit(0).cast("bigint").alias("rows"))
    )
    return counts.unionByName(zero_none)


def high_water(typed: DataFrame) -> DataFrame:
    """Per file: its row count and the greatest valid version and update stamps over all rows."""
    return typed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("system_timestamp").alias("max_system_timestamp"),
        F.max("updated_at").alias("max_updated_at"),
    )


def duplicate_ids(conformed: DataFrame) -> DataFrame:
    """Valid ids seen in more than one row of a file, with rows and distinct raw row images."""
    image = F.struct(*[F.col(RAW + c) for c in CHANGE_COLUMNS])
    per_image = (
        conformed.filter(F.col("id").isNotNull())
        .groupBy("file_name", "id", image.alias("image"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_image.groupBy("file_name", "id")
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .filter(F.col("rows") > 1)
    )


def second_latest_update(typed: DataFrame) -> DataFrame:
    """Per file, the greatest second-latest ``updated_at`` over the ids it repeats.

    A checkpoint below this value admits two rows of one id, which fails the
    file. The top-two filter lets Spark keep at most two rows per id and map
    task before the shuffle, so a hot id costs no more than a cold one.
    """
    w = Window.partitionBy("file_name", "id").orderBy(F.col("updated_at").desc())
    ranked = (
        typed.filter(F.col("id").isNotNull() & F.col("updated_at").isNotNull())
        .select("file_name", "id", "updated_at", F.row_number().over(w).alias("rn"))
        .filter(F.col("rn") <= 2)
    )
    return (
        ranked.filter(F.col("rn") == 2)
        .groupBy("file_name")
        .agg(F.max("updated_at").alias("duplicate_at"))
    )

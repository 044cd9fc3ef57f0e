"""Tables kept as numbered versions, so that readers never meet a half-written one.

A write goes to a new folder ``<table>/version-<n>``. Readers take the greatest version whose write was completed, which
Spark marks with a ``_SUCCESS`` file. A write that fails leaves the version before it in force.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION = re.compile(r"version-(\d+)")


def _versions(spark: SparkSession, table: str) -> dict[int, bool]:
    """Each version of the table and whether its write was completed."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return {}
    found = {}
    for status in files.listStatus(path):
        version = _VERSION.fullmatch(status.getPath().getName())
        if version:
            done = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            found[int(version[1])] = files.exists(done)
    return found


def latest_path(spark: SparkSession, table: str) -> str | None:
    """The folder of the latest completed version; None when there is none yet."""
    done = [version for version, completed in _versions(spark, table).items() if completed]
    return f"{table}/version-{max(done)}" if done else None


def read_latest(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The latest completed version; an empty table when there is none yet."""
    path = latest_path(spark, table)
    return spark.createDataFrame([], schema) if path is None else spark.read.schema(schema).parquet(path)


def write_next(df: DataFrame, table: str) -> None:
    """Write ``df`` as the table's next version. ``df`` may read the version in force."""
    version = max(_versions(df.sparkSession, table), default=0) + 1
    df.write.mode("errorifexists").parquet(f"{table}/version-{version}")

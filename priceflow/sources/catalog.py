"""Tables of the session's catalog that follow a table kept as one folder for each version.

A view over such a table reads the version that the catalog names when the view is read, so it is defined once. Changing the
location is one step of the catalog: a reader meets the version before it or the one after it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def point_table(spark: SparkSession, name: str, path: str, schema: StructType) -> None:
    """Let the catalog's table ``name`` hold the Parquet files under ``path``; it is created if the catalog lacks it."""
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
        return
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} is a table or view with data of its own")
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)

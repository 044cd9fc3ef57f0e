"""Readers for the landed inputs of the price service, kept as Parquet tables in one folder.

``price_changes`` holds change-file rows as read (text), ``change_files`` the
landing manifest, ``current_prices`` and ``checkpoint_log`` the state left by
an earlier run, and ``currency_responses`` / ``rate_responses`` the raw
answers of the currency web service.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from priceflow.schemas import (
    CHANGE_COLUMNS,
    CHECKPOINT_COLUMNS,
    CURRENCY_RESPONSES,
    ITEM_COLUMNS,
    MANIFEST,
    RATE_RESPONSES,
)


class Landed:
    """The landed tables under ``folder`` (``<folder>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def price_changes(self) -> DataFrame:
        return self._read("price_changes").select("file_name", *CHANGE_COLUMNS)

    def change_files(self) -> DataFrame:
        return self._read("change_files").select(*[f.name for f in MANIFEST.fields])

    def change_lines(self) -> DataFrame:
        return self._read("change_lines").select("file_name", "line_id", "line")

    def current_prices(self) -> DataFrame:
        return self._read("current_prices").select(*ITEM_COLUMNS)

    def checkpoint_log(self) -> DataFrame:
        return self._read("checkpoint_log").select(*CHECKPOINT_COLUMNS)

    def currency_responses(self) -> DataFrame:
        return self._read("currency_responses").select(*[f.name for f in CURRENCY_RESPONSES.fields])

    def rate_responses(self) -> DataFrame:
        return self._read("rate_responses").select(*[f.name for f in RATE_RESPONSES.fields])

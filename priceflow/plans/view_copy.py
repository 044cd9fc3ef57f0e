"""A stored copy of the NOK view that each run of the job brings up to date.

The copy notes the item table and the rates that it shows. If those aren't the ones in force when a run starts, as after a run
that died half-way, the copy is built anew first; otherwise only what the run changed is converted.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from priceflow.operators.convert import convert_prices
from priceflow.operators.merge import upsert
from priceflow.operators.view_changes import view_changes
from priceflow.plans.ingest_job import IngestStopped, run_ingest
from priceflow.plans.refresh_job import ReferenceTables
from priceflow.schemas import CONVERTED_TYPE
from priceflow.session import materialize
from priceflow.sources.tables import ItemStore
from priceflow.sources.versions import latest_path, read_latest, write_next

log = logging.getLogger(__name__)

VIEW_ROWS = StructType(
    [
        StructField("id", StringType()),
        StructField("item", StringType()),
        StructField("price", CONVERTED_TYPE),
        StructField("currency", StringType()),
    ]
)
SHOWN = StructType([StructField("items_path", StringType()), StructField("rates_path", StringType())])


class ViewCopy:
    """The NOK view of a store's items at the stored rates, kept as a table under ``root``."""

    def __init__(self, store: ItemStore, reference: ReferenceTables, root: str):
        self.store = store
        self.reference = reference
        self.spark = store.spark
        self.path = f"{root.rstrip('/')}/prices"
        self.shown_path = f"{root.rstrip('/')}/shown"

    def table(self) -> DataFrame:
        return read_latest(self.spark, self.path, VIEW_ROWS)

    def _in_force(self) -> tuple[str | None, str | None]:
        return self.store.current_path(), latest_path(self.spark, self.reference.rates_path)

    def _write(self, rows: DataFrame) -> None:
        write_next(rows, self.path)
        write_next(self.spark.createDataFrame([self._in_force()], SHOWN), self.shown_path)

    def is_current(self) -> bool:
        """Whether the copy shows the tables in force."""
        shown = read_latest(self.spark, self.shown_path, SHOWN).first()
        return shown is not None and tuple(shown) == self._in_force()

    def rebuild(self) -> None:
        """Convert every item."""
        self._write(convert_prices(self.store.table(), self.reference.rates()))

    def run(self, currency_responses: DataFrame, rate_responses: DataFrame, raw: DataFrame, ordered_manifest: DataFrame) -> DataFrame:
        """Apply new refreshes and change files, then bring the copy up to date; returns the rows that changed in it.

        A failing refresh keeps the stored rates and the ingest still runs. A failing file ends the ingest; the changes of the
        files before it are in the copy.
        """
        if not self.is_current():
            self.rebuild()
        rates_before = self.reference.rates()
        try:
            self.reference.apply(currency_responses, rate_responses)
        except Exception:
            log.exception("reference-data refresh failed; the ingest still runs")
        try:
            result = run_ingest(self.store, raw, ordered_manifest)
        except IngestStopped as stop:
            result = stop.result
        touched = materialize(result.merge.touched if result.any_applied else result.stored.select("id").limit(0))
        changes = materialize(view_changes(result.stored, self.store.table(), touched, rates_before, self.reference.rates()))
        self._write(upsert(self.table(), changes.select(*VIEW_ROWS.names), ["id"]))
        return changes

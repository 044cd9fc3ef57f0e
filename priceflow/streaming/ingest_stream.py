"""The ingest as a Structured Streaming job over a landing folder.

The file source hands over one file per micro-batch (or a few, when asked),
in modification-time (arrival) order; files with equal times come in the order in
which the file system lists them, by name on most. Each micro-batch applies the batch ingest rules to its file
with the table and checkpoint the previous micro-batch published. The store's
log is the source of truth: a file it already lists as applied is not applied
again, so a retried micro-batch is a harmless replay and a restarted stream
applies no file twice. A failing file stops the stream with an error; it and
later files change nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from priceflow.operators.ingest import ADVANCE_ALL
from priceflow.plans.ingest_job import run_ingest
from priceflow.sources.change_files import CSV_OPTIONS, READ_SCHEMA, _folder_path, split_headers
from priceflow.sources.tables import ItemStore

log = logging.getLogger(__name__)

# The file source ignores a new file that is this much older than the newest one it has seen, by default a week.
NEVER_TOO_OLD = "36500d"


def _apply_file(store: ItemStore, base: str, advance_from: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        rows, headers = split_headers(batch, base)
        # Files of this micro-batch that the log does not list as applied yet, in arrival order.
        fresh = headers.join(store.applied_files(), "file_name", "left_anti")
        todo = [r["file_name"] for r in fresh.select("file_name").distinct().collect()]
        if not todo:
            log.info("micro-batch %d holds no file to apply (empty file or replay); skipped", batch_id)
            return
        arrival = Window.orderBy("landed_at", "file_name")
        ordered = fresh.select("file_name", F.row_number().over(arrival).alias("file_seq"), "header")
        result = run_ingest(store, rows, ordered, advance_from=advance_from)
        if result.table_path is not None:
            store.drop_superseded(result.table_path)

    return apply


def ingest_stream(
    spark: SparkSession,
    store: ItemStore,
    landing: str,
    checkpoint_location: str,
    advance_from: str = ADVANCE_ALL,
    multi_line: bool = True,
    available_now: bool = True,
    files_per_batch: int = 1,
):
    """Start the streaming ingest of ``landing``; with ``available_now`` run until it is consumed.

    ``files_per_batch`` files (one by default) form a micro-batch; they are
    applied in arrival order with the same rules, so larger batches give the
    same table while rewriting it less often. Returns the started query
    (already terminated when ``available_now``); a failing file surfaces as the
    query's exception.
    """
    store.seed()
    base = _folder_path(spark, landing)
    stream = (
        spark.readStream.schema(READ_SCHEMA)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true" if multi_line else "false")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", NEVER_TOO_OLD)
        .csv(landing)
        .select("*", "_metadata")
    )
    writer = (
        stream.writeStream.foreachBatch(_apply_file(store, base, advance_from))
        .option("checkpointLocation", checkpoint_location)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query

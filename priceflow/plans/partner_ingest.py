"""Ingest of partner files, which are kept as lines of text and are often broken.

A failing file is set aside whole: it changes neither the table nor the checkpoint, and the next file is taken. Its lines and
the reasons why it failed are kept, to be shown to the partner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.operators.ingest import FAILED, order_by_name, rows_of
from priceflow.plans.ingest_job import run_ingest
from priceflow.schemas import CHANGE_COLUMNS
from priceflow.session import materialize
from priceflow.sources.change_files import parse_change_lines
from priceflow.sources.tables import ItemStore
from priceflow.sources.versions import write_next


def ingest_partner_lines(store: ItemStore, lines: DataFrame) -> DataFrame:
    """Apply all files of ``lines`` (``file_name``, ``line_id``, ``line``) in name order; returns why files were set aside.

    The result has one row per failing file and reason, with the number of ``rows`` that show it. Reason ``fields`` stands for
    rows with too many fields, ``timestamp`` for those of them and of other rows without readable stamps. Each run writes its
    reasons and the lines of the failing files as the next versions of two tables under ``set_aside`` in the store's folder.
    """
    rows, manifest = parse_change_lines(lines)
    rows, manifest = materialize(rows), materialize(manifest)
    result = run_ingest(store, rows.drop("fields"), order_by_name(manifest), set_aside=True)
    failed = result.files.filter(F.col("outcome") == FAILED).select("file_name")
    too_long = rows_of(rows.filter(F.col("fields") > len(CHANGE_COLUMNS)), failed).groupBy("file_name").agg(F.count("*").alias("rows"))
    reasons = materialize(result.failure.unionByName(too_long.withColumn("reason", F.lit("fields"))))
    write_next(reasons, f"{store.root}/set_aside/reasons")
    write_next(rows_of(lines, failed), f"{store.root}/set_aside/lines")
    return reasons

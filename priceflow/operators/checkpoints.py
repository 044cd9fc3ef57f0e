"""Checkpoint log queries.

The log is append-only. The row in force for a pipeline is the one written
last (greatest ``updated_at``, then greatest ``id``), even when an earlier row
holds a later mark: a later row resets the mark. Pipeline names are compared
exactly, so case or padding variants are separate pipelines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.schemas import INGEST_PIPELINE, SEED_CHECKPOINT_SQL

# The value in force for a pipeline that has no log row yet.
SEED_CHECKPOINT = dt.datetime(1900, 1, 1, 0, 1, tzinfo=dt.timezone.utc)


def latest_checkpoint(log: DataFrame) -> DataFrame:
    """One row per pipeline name: the columns of its most recently written log row."""
    written = F.struct("updated_at", "id")
    row = F.struct("id", "last_system_timestamp", "updated_at")
    return (
        log.groupBy("pipeline_name")
        .agg(F.max_by(row, written).alias("r"))
        .select("pipeline_name", "r.id", "r.last_system_timestamp", "r.updated_at")
    )


def checkpoint_in_force(log: DataFrame, pipeline: str = INGEST_PIPELINE) -> DataFrame:
    """A one-row frame with the checkpoint in force for ``pipeline``; the seed when it has no row."""
    written = F.struct("updated_at", "id")
    return log.filter(F.col("pipeline_name") == pipeline).agg(
        F.coalesce(F.max_by("last_system_timestamp", written), F.expr(SEED_CHECKPOINT_SQL)).alias(
            "checkpoint"
        )
    )


def checkpoint_value(log: DataFrame | None, pipeline: str = INGEST_PIPELINE) -> dt.datetime:
    """The checkpoint in force as an aware UTC datetime (a single value reaches the driver)."""
    if log is None:
        return SEED_CHECKPOINT
    micros = checkpoint_in_force(log, pipeline).select(F.unix_micros("checkpoint")).first()[0]
    return from_micros(micros)


def from_micros(micros: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def to_micros(value: dt.datetime) -> int:
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def write_time(after: dt.datetime | None) -> dt.datetime:
    """Now, or just after ``after`` if the clock lags behind the log."""
    now = dt.datetime.now(dt.timezone.utc)
    if after is not None and now <= after:
        return after + dt.timedelta(microseconds=1)
    return now


def next_log_rows(
    marks: DataFrame,
    start_id: int,
    written_at: dt.datetime,
    pipeline: str = INGEST_PIPELINE,
) -> DataFrame:
    """Log rows for ``marks`` (``seq``, ``last_system_timestamp`` and extra columns), ready to append.

    ``id`` continues the log after ``start_id`` in ``seq`` order; every row carries
    the same write time, which the caller keeps later than the existing log.
    """
    from pyspark.sql.window import Window

    rank = F.row_number().over(Window.orderBy("seq"))
    return marks.select(
        (F.lit(start_id) + rank).cast("bigint").alias("id"),
        F.lit(pipeline).alias("pipeline_name"),
        "last_system_timestamp",
        F.lit(written_at).cast("timestamp").alias("updated_at"),
        *[c for c in marks.columns if c not in ("seq", "last_system_timestamp")],
    )

"""Checkpointed, newer-version-wins ingest of ordered change files.

Rules, per file in order, with ``cp`` the checkpoint in force:

1. The file fails if its header is not the expected one or if any row has a
   malformed ``updated_at`` or ``system_timestamp``.
2. Rows with ``updated_at > cp`` are admitted; the others are late.
3. Without admitted rows the file is skipped and ``cp`` stays.
4. The file fails if an admitted row has a problem or two admitted rows share an id.
5. Otherwise its admitted rows are merged (strictly newer ``system_timestamp``
   wins) and ``cp`` becomes the later of ``cp`` and the greatest
   ``system_timestamp`` of all rows of the file (or, with
   ``advance_from="admitted"``, of its admitted rows only).
6. At the first failing file the run stops; it and later files leave no trace.
   With ``set_aside``, only the failing file leaves none, and the next one is taken.

Whether a file is applied depends only on a few values per file: its greatest
``updated_at`` and ``system_timestamp``, whether it has a malformed stamp, and
the lowest checkpoint at which it no longer fails (the greatest ``updated_at``
among rows with a problem and among second copies of an id). These are
computed by one distributed aggregation; the ordered fold over them touches one
small row per file. The rows themselves are then split by a broadcast join
against the per-file plan and merged once, so the table is rewritten once per
run instead of once per file.
"""

from __future__ import annotations

import sys
import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.window import Window

from priceflow.operators.changes import (
    RAW,
    bad_stamp,
    conform,
    has_problem,
    header_ok,
    second_latest_update,
)
from priceflow.operators.checkpoints import to_micros
from priceflow.operators.merge import DEFAULT_BROADCAST_ROWS, small, upsert_newer
from priceflow.schemas import CHANGE_COLUMNS, ITEM_COLUMNS
from priceflow.session import materialize

APPLIED, SKIPPED, FAILED, NOT_RUN = "applied", "skipped", "failed", "not_run"

ADVANCE_ALL = "all"
ADVANCE_ADMITTED = "admitted"


# --------------------------------------------------------------------------- file order


def order_by_name(manifest: DataFrame) -> DataFrame:
    """Manifest rows with ``file_seq``: rank by file name (binary order) from 1."""
    return manifest.withColumn("file_seq", F.row_number().over(Window.orderBy("file_name")))


def order_by_arrival(manifest: DataFrame) -> DataFrame:
    """Manifest rows with ``arrival_seq``: rank by ``landed_at``, ties by file name, from 1."""
    return manifest.withColumn(
        "arrival_seq", F.row_number().over(Window.orderBy("landed_at", "file_name"))
    )


def order_by_list(manifest: DataFrame, names: list[str]) -> tuple[DataFrame, DataFrame]:
    """Manifest rows in the order of ``names``, and the listed names that have no manifest row.

    The list is the caller's explicit file list, so it already sits on the driver.
    """
    spark = manifest.sparkSession
    listed = spark.createDataFrame(
        [(n, i + 1) for i, n in enumerate(names)], "file_name string, file_seq int"
    )
    ordered = manifest.join(F.broadcast(listed), "file_name")
    missing = listed.join(manifest.select("file_name"), "file_name", "left_anti")
    return ordered, missing


# Files up to which a scan is told their names.
NAMED_FILES = 1_000


def rows_of(rows: DataFrame, files: DataFrame) -> DataFrame:
    """The rows of some files. A moderate number of names goes down to the scan, which then passes over other files' rows."""
    names = [r["file_name"] for r in files.select("file_name").distinct().limit(NAMED_FILES + 1).collect()]
    if len(names) <= NAMED_FILES:
        return rows.filter(F.col("file_name").isin(names))
    return rows.join(small(files.select("file_name").distinct()), "file_name", "left_semi")


# --------------------------------------------------------------------------- the fold

_FOLD_OUT = StructType(
    [
        StructField("file_name", StringType()),
        StructField("file_seq", IntegerType()),
        StructField("outcome", StringType()),
        StructField("rows", LongType()),
        StructField("before_us", LongType()),
        StructField("after_us", LongType()),
    ]
)


def _fold(cp0: int, advance_from: str, set_aside: bool):
    """The ordered checkpoint fold over one summary row per file (pandas, one small task)."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("file_seq", kind="stable")
        cp = cp0
        stopped = False
        out = []
        for r in pdf.itertuples(index=False):
            if stopped:
                out.append((r.file_name, r.file_seq, NOT_RUN, r.rows, None, None))
                continue
            max_u = None if pd.isna(r.max_u) else int(r.max_u)
            fail_at = None if pd.isna(r.fail_at) else int(r.fail_at)
            if r.header_bad or r.stamp_bad:
                out.append((r.file_name, r.file_seq, FAILED, r.rows, cp, None))
                stopped = not set_aside
            elif max_u is None or max_u <= cp:
                out.append((r.file_name, r.file_seq, SKIPPED, r.rows, cp, cp))
            elif fail_at is not None and fail_at > cp:
                out.append((r.file_name, r.file_seq, FAILED, r.rows, cp, None))
                stopped = not set_aside
            else:
                if advance_from == ADVANCE_ADMITTED:
                    mark = _admitted_mark(r.stair_u, r.stair_s, cp)
                else:
                    mark = int(r.max_s)
                after = max(cp, mark) if mark is not None else cp
                out.append((r.file_name, r.file_seq, APPLIED, r.rows, cp, after))
                cp = after
        folded = pd.DataFrame(out, columns=[f.name for f in _FOLD_OUT.fields], dtype=object)
        # Nullable integers: instants in microseconds do not fit into floats.
        return folded.astype({"file_seq": "Int32", "rows": "Int64", "before_us": "Int64", "after_us": "Int64"})

    return run


def _admitted_mark(stair_u, stair_s, cp: int) -> int | None:
    """Greatest version stamp among rows updated after ``cp``, read off the file's staircase.

    The staircase lists the steps (updated_at, system_timestamp) by descending
    ``updated_at``, each step's stamp greater than all before it; the answer is
    the greatest stamp among steps still above ``cp``.
    """
    best = None
    if stair_u is None:
        return None
    for u, s in zip(stair_u, stair_s):
        if u > cp:
            best = s if best is None else max(best, s)
        else:
            break
    return None if best is None else int(best)


_STEP_OUT = StructType(
    [
        StructField("file_name", StringType()),
        StructField("u", LongType()),
        StructField("s", LongType()),
        StructField("segment", IntegerType()),
        StructField("segment_max", LongType()),
    ]
)


def _local_steps(batches):
    """Per task: points whose version stamp beats every point of the same file with a later update stamp.

    Rows arrive sorted by file, then by descending update stamp, so one running
    maximum per file is all the state kept.
    """
    from pyspark import TaskContext

    segment = TaskContext.get().partitionId()
    current, best = None, None
    kept = []
    seg_max = {}
    for pdf in batches:
        for name, u, s_ in zip(pdf["file_name"], pdf["u"], pdf["s"]):
            if name != current:
                current, best = name, None
            if best is None or s_ > best:
                kept.append((name, int(u), int(s_)))
                best = int(s_)
            seg_max[name] = best
    yield pd.DataFrame(
        [(n, u, s_, segment, seg_max[n]) for n, u, s_ in kept],
        columns=[f.name for f in _STEP_OUT.fields],
    )


def _staircase(conformed: DataFrame) -> DataFrame:
    """Per file, the update stamps at which the greatest later version stamp changes.

    Points are first reduced to one per (file, update stamp). They are then
    range-partitioned on (file, update stamp), so a file holding a large share
    of the rows spreads over many tasks, each owning a contiguous stamp range.
    Each task keeps its local steps; a step survives when it beats the greatest
    version stamp of all later ranges of its file, found over one small row
    per (file, task).
    """
    points = (
        conformed.filter(F.col("updated_at").isNotNull() & F.col("system_timestamp").isNotNull())
        .groupBy("file_name", "updated_at")
        .agg(F.max("system_timestamp").alias("s"))
        .select("file_name", F.unix_micros("updated_at").alias("u"), F.unix_micros("s").alias("s"))
    )
    parts = conformed.sparkSession.sparkContext.defaultParallelism
    local = (
        points.repartitionByRange(parts, "file_name", "u")
        .sortWithinPartitions("file_name", F.col("u").desc())
        .mapInPandas(_local_steps, _STEP_OUT)
    )
    later = Window.partitionBy("file_name").orderBy(F.col("segment").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    segments = (
        local.groupBy("file_name", "segment")
        .agg(F.max("segment_max").alias("segment_max"))
        .withColumn("later_max", F.max("segment_max").over(later))
        .select("file_name", "segment", "later_max")
    )
    steps = local.join(F.broadcast(segments), ["file_name", "segment"]).filter(
        F.col("later_max").isNull() | (F.col("s") > F.col("later_max"))
    )
    ordered = F.sort_array(F.collect_list(F.struct(F.col("u"), F.col("s"))), asc=False)
    return steps.groupBy("file_name").agg(ordered.alias("stair")).select(
        "file_name",
        F.col("stair.u").alias("stair_u"),
        F.col("stair.s").alias("stair_s"),
    )


def file_summaries(conformed: DataFrame, ordered_manifest: DataFrame, advance_from: str) -> DataFrame:
    """One row per listed file with the values the checkpoint fold needs."""
    per_file = conformed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(bad_stamp()).alias("stamp_rows"),
        F.unix_micros(F.max("updated_at")).alias("max_u"),
        F.unix_micros(F.max("system_timestamp")).alias("max_s"),
        F.max(F.when(F.size("problems") > 0, F.col("updated_at"))).alias("problem_at"),
    )
    dups = second_latest_update(conformed)
    summary = (
        ordered_manifest.select("file_name", "file_seq", "header")
        .join(per_file, "file_name", "left")
        .join(dups, "file_name", "left")
        .select(
            "file_name",
            F.col("file_seq").cast("int").alias("file_seq"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(~header_ok(F.col("header")), F.lit(False)).alias("header_bad"),
            (F.coalesce(F.col("stamp_rows"), F.lit(0)) > 0).alias("stamp_bad"),
            "max_u",
            "max_s",
            F.unix_micros(F.greatest("problem_at", "duplicate_at")).alias("fail_at"),
        )
    )
    if advance_from == ADVANCE_ADMITTED:
        summary = summary.join(_staircase(conformed), "file_name", "left")
    return summary


def fails_alone(rows: DataFrame, manifest: DataFrame, checkpoint: dt.datetime) -> DataFrame:
    """Per file of the manifest, whether it would fail if it were the only file of a run: ``file_name``, ``fails``."""
    alone = file_summaries(conform(rows), manifest.withColumn("file_seq", F.lit(1)), ADVANCE_ALL)
    fails_at = F.coalesce(F.col("fail_at") > to_micros(checkpoint), F.lit(False))
    return alone.select("file_name", (F.col("header_bad") | F.col("stamp_bad") | fails_at).alias("fails"))


def plan_files(
    conformed: DataFrame,
    ordered_manifest: DataFrame,
    checkpoint: dt.datetime,
    advance_from: str = ADVANCE_ALL,
    summary: DataFrame | None = None,
    set_aside: bool = False,
) -> DataFrame:
    """Per file in order: outcome and the checkpoint before and after it.

    ``summary`` is what :func:`file_summaries` finds, if that is known already; then no change row is read.

    The fold runs in one task over one summary row per file (the run's file
    count, not its row count); the result is materialized so later joins
    reuse it.
    """
    if advance_from not in (ADVANCE_ALL, ADVANCE_ADMITTED):
        raise ValueError(f"advance_from must be {ADVANCE_ALL!r} or {ADVANCE_ADMITTED!r}")
    if summary is None:
        summary = file_summaries(conformed, ordered_manifest, advance_from)
    folded = (
        summary.withColumn("_one", F.lit(0))
        .withColumns({c: F.col(c).cast("string") for c in ("max_u", "max_s", "fail_at")})
        .groupBy("_one")
        .applyInPandas(_fold(to_micros(checkpoint), advance_from, set_aside), _FOLD_OUT)
    )
    plan = folded.join(
        ordered_manifest.select("file_name", F.col("file_seq").cast("int"), header_ok(F.col("header")).alias("header_ok")),
        ["file_name", "file_seq"],
    ).select(
        "file_name",
        "file_seq",
        "outcome",
        "header_ok",
        F.col("rows").cast("bigint").alias("rows"),
        F.timestamp_micros("before_us").alias("checkpoint_before"),
        F.timestamp_micros("after_us").alias("checkpoint_after"),
    )
    return materialize(plan)


# --------------------------------------------------------------------------- results


@dataclass
class IngestResult:
    """Everything an ingest run decides, as lazy frames over the same per-file plan."""

    files: DataFrame
    """Per file: ``file_name``, ``file_seq``, ``outcome``, ``header_ok``, ``rows``, ``checkpoint_before``, ``checkpoint_after``."""
    rows: DataFrame
    """Conformed change rows with their file's ``file_seq``, ``outcome`` and ``checkpoint_before``."""
    stored: DataFrame
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
    table_path: str | None = field(default=None)
    """Snapshot folder the run published, when it applied a file."""

    @cached_property
    def admitted(self) -> DataFrame:
        """Typed rows of applied files with ``updated_at`` after their file's checkpoint."""
        applied = self.files.filter(F.col("outcome") == APPLIED)
        return rows_of(self.rows, applied).filter(
            (F.col("outcome") == APPLIED) & (F.col("updated_at") > F.col("checkpoint_before"))
        )

    @cached_property
    def late(self) -> DataFrame:
        """Raw rows of applied and skipped files that were not admitted, with that checkpoint."""
        return self.rows.filter(
            F.col("outcome").isin(APPLIED, SKIPPED)
            & (F.col("updated_at").isNull() | (F.col("updated_at") <= F.col("checkpoint_before")))
        ).select(
            "file_name",
            *[F.col(RAW + c).alias(c) for c in CHANGE_COLUMNS],
            F.col("checkpoint_before").alias("checkpoint"),
        )

    @cached_property
    def stats(self) -> dict:
        """Counts over the small per-file plan, in one job: files, applied files and their rows, the failing file."""
        applied = F.col("outcome") == APPLIED
        row = self.files.agg(
            F.count(F.lit(1)).alias("files"),
            F.count_if(applied).alias("applied"),
            F.sum(F.when(applied, F.col("rows"))).alias("applied_rows"),
            F.max(F.when(F.col("outcome") == FAILED, F.col("file_name"))).alias("failed"),
        ).first()
        return {
            "files": int(row["files"]),
            "applied": int(row["applied"]),
            "applied_rows": int(row["applied_rows"] or 0),
            "failed": row["failed"],
        }

    @property
    def admitted_bound(self) -> int:
        """Rows of applied files: an upper bound on admitted rows, read off the small plan."""
        return self.stats["applied_rows"]

    @cached_property
    def merge(self):
        incoming = self.admitted.select(*ITEM_COLUMNS, "file_seq", "file_name")
        return upsert_newer(
            self.stored,
            incoming,
            key="id",
            version="system_timestamp",
            seq="file_seq",
            carry=["file_name"],
            max_broadcast_rows=self.max_broadcast_rows,
            touched_bound=self.admitted_bound,
        )

    @property
    def table(self) -> DataFrame:
        """The item table after the run, one row per id."""
        if not self.any_applied:
            return self.stored
        return self.merge.table

    @property
    def any_applied(self) -> bool:
        return self.stats["applied"] > 0

    @property
    def failed_file(self) -> str | None:
        return self.stats["failed"]

    @property
    def admitted_changes(self) -> DataFrame:
        """Admitted rows, typed, with what the merge did with each (inserted, updated or kept)."""
        return self.merge.outcomes.select("file_name", *ITEM_COLUMNS, "outcome")

    @property
    def checkpoints(self) -> DataFrame:
        """Applied files in order with the checkpoint after each: ``seq``, ``last_system_timestamp``, ``file_name``."""
        return self.files.filter(F.col("outcome") == APPLIED).select(
            F.col("file_seq").alias("seq"),
            F.col("checkpoint_after").alias("last_system_timestamp"),
            "file_name",
        )

    @property
    def skipped(self) -> DataFrame:
        """Files before the failing one that admitted no row, with the checkpoint in force and their rows."""
        return self.files.filter(F.col("outcome") == SKIPPED).select(
            "file_name", F.col("checkpoint_before").alias("checkpoint"), "rows"
        )

    @property
    def report(self) -> DataFrame:
        """Per file: outcome, row counts by fate and the checkpoints around it."""
        counts = self.rows.groupBy("file_name").agg(
            F.count_if(
                F.col("updated_at").isNull() | (F.col("updated_at") <= F.col("checkpoint_before"))
            ).alias("late_n"),
        )
        merged = (
            self.merge.outcomes.groupBy("file_seq").agg(
                F.count_if(F.col("outcome") == "inserted").alias("ins"),
                F.count_if(F.col("outcome") == "updated").alias("upd"),
                F.count_if(F.col("outcome") == "kept").alias("kep"),
            )
            if self.any_applied
            else self.files.sparkSession.createDataFrame([], "file_seq int, ins bigint, upd bigint, kep bigint")
        )
        ran = F.col("outcome").isin(APPLIED, SKIPPED)
        applied = F.col("outcome") == APPLIED
        rows = F.coalesce("rows", F.lit(0)).cast("bigint")
        late_n = F.coalesce("late_n", F.lit(0)).cast("bigint")

        def moved(c: str):
            return F.when(applied, F.coalesce(c, F.lit(0))).when(
                F.col("outcome") == SKIPPED, F.lit(0)
            ).cast("bigint")

        return (
            self.files.join(counts, "file_name", "left")
            .join(merged, "file_seq", "left")
            .select(
                "file_name",
                "file_seq",
                "outcome",
                rows.alias("rows"),
                F.when(ran, late_n).alias("late"),
                F.when(ran, rows - late_n).alias("admitted"),
                moved("ins").alias("inserted"),
                moved("upd").alias("updated"),
                moved("kep").alias("kept"),
                F.when(F.col("outcome") != NOT_RUN, F.col("checkpoint_before")).alias("checkpoint_before"),
                F.when(ran, F.col("checkpoint_after")).alias("checkpoint_after"),
            )
        )

    @property
    def failure(self) -> DataFrame:
        """Why each failing file fails: one row per reason, with the rows showing it."""
        failed = self.rows.filter(F.col("outcome") == FAILED)
        info = self.files.filter(F.col("outcome") == FAILED).select("file_name", "header_ok")
        admitted = F.col("updated_at") > F.col("checkpoint_before")
        missing = F.exists("problems", lambda p: p.startswith("missing_"))
        invalid = has_problem("bad_id") | has_problem("bad_price") | has_problem("bad_created_at")
        per_file = failed.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("all_rows"),
            F.count_if(bad_stamp()).alias("stamp_rows"),
            F.count_if(admitted & missing).alias("missing_rows"),
            F.count_if(admitted & invalid).alias("invalid_rows"),
        )
        dup_ids = (
            failed.filter(admitted & F.col("id").isNotNull())
            .groupBy("file_name", "id")
            .agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1)
            .groupBy("file_name")
            .agg(F.sum("n").alias("duplicate_rows"))
        )
        s = info.join(per_file, "file_name", "left").join(dup_ids, "file_name", "left")
        header_bad = F.coalesce(~F.col("header_ok"), F.lit(False))
        stamp_bad = F.coalesce(F.col("stamp_rows"), F.lit(0)) > 0
        reasons = F.when(header_bad, F.array(F.struct(F.lit("header").alias("reason"), F.coalesce("all_rows", F.lit(0)).alias("rows")))).when(
            stamp_bad, F.array(F.struct(F.lit("timestamp").alias("reason"), F.col("stamp_rows").alias("rows")))
        ).otherwise(
            F.filter(
                F.array(
                    F.struct(F.lit("missing").alias("reason"), F.col("missing_rows").alias("rows")),
                    F.struct(F.lit("invalid").alias("reason"), F.col("invalid_rows").alias("rows")),
                    F.struct(F.lit("duplicate").alias("reason"), F.coalesce("duplicate_rows", F.lit(0)).alias("rows")),
                ),
                lambda r: r["rows"] > 0,
            )
        )
        return s.select("file_name", F.explode(reasons).alias("r")).select(
            "file_name", "r.reason", F.col("r.rows").cast("bigint").alias("rows")
        )


def ingest(
    raw: DataFrame,
    ordered_manifest: DataFrame,
    stored: DataFrame,
    checkpoint: dt.datetime,
    advance_from: str = ADVANCE_ALL,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    summary: DataFrame | None = None,
    set_aside: bool = False,
) -> IngestResult:
    """Plan an ingest of ``raw`` change rows over ``stored``, files in ``file_seq`` order.

    ``ordered_manifest`` has one row per file to take (``file_name``,
    ``file_seq``, ``header``); rows of files it does not list are ignored.
    ``summary`` is passed on to :func:`plan_files`. With ``set_aside``, files after a failing one are still taken. Nothing is written: see
    :mod:`priceflow.plans.ingest_job` for the job that publishes the table and the log.
    """
    conformed = conform(raw)
    files = plan_files(conformed, ordered_manifest, checkpoint, advance_from, summary, set_aside)
    result = IngestResult(files=files, rows=None, stored=stored, max_broadcast_rows=max_broadcast_rows)
    plan = files.select("file_name", "file_seq", "outcome", "checkpoint_before")
    if result.stats["files"] <= max_broadcast_rows:
        plan = F.broadcast(plan)
    result.rows = conformed.join(plan, "file_name")
    return result


# Executors need not have this package installed: its task code ships by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

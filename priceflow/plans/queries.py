"""The service's queries and jobs over a folder of landed tables.

Each function takes a Spark session and the folder holding the landed Parquet
tables (see :class:`priceflow.sources.landed.Landed`) and returns a lazy
DataFrame. Jobs that publish tables write them under a fresh folder below the
session's shared checkpoint directory and return what they published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceflow.operators import changes as ch
from priceflow.operators.checkpoints import checkpoint_value
from priceflow.operators.checkpoints import latest_checkpoint as latest_checkpoint_rows
from priceflow.operators.ingest import (
    ADVANCE_ADMITTED,
    ADVANCE_ALL,
    IngestResult,
    fails_alone,
    ingest,
    order_by_arrival,
    order_by_name,
)
from priceflow.operators.merge import compact_newest, small
from priceflow.operators.refresh import Refresh
from priceflow.plans.partner_ingest import ingest_partner_lines
from priceflow.schemas import CHANGE_COLUMNS, CURRENCIES, ITEM_COLUMNS, RATES
from priceflow.session import new_work_dir
from priceflow.sources.change_files import malformed_lines, parse_change_lines
from priceflow.sources.landed import Landed

# ----------------------------------------------------------------------------- helpers


def _landed(spark: SparkSession, folder: str) -> Landed:
    return Landed(spark, folder)


def planned(landed: Landed, advance_from: str = ADVANCE_ALL) -> IngestResult:
    """The ingest decisions over the landed state, without writing anything."""
    cp = checkpoint_value(landed.checkpoint_log())
    return ingest(
        landed.price_changes(),
        order_by_name(landed.change_files()),
        landed.current_prices(),
        cp,
        advance_from,
    )


def refreshed(landed: Landed) -> Refresh:
    return Refresh(landed.currency_responses(), landed.rate_responses())


# ----------------------------------------------------------------------------- change feed


def typed_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw change row conformed to the item types, with its problems."""
    return ch.typed_changes(_landed(spark, folder).price_changes())


def change_quality_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and problem name, rows showing it; a ``none`` row per file for clean rows."""
    return ch.quality_by_file(ch.typed_changes(_landed(spark, folder).price_changes()))


def file_high_water(spark: SparkSession, folder: str) -> DataFrame:
    """Per change file, its row count and greatest valid version and update stamps."""
    return ch.high_water(ch.typed_changes(_landed(spark, folder).price_changes()))


def duplicate_ids_in_file(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ids repeated within one change file, with their row and distinct-image counts."""
    return ch.duplicate_ids(ch.conform(_landed(spark, folder).price_changes()))


def change_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files with batch order, arrival order, header check and row count."""
    landed = _landed(spark, folder)
    manifest = order_by_arrival(order_by_name(landed.change_files()))
    counts = landed.price_changes().groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
    return manifest.join(small(counts), "file_name", "left").select(
        "file_name",
        F.col("file_seq").cast("int"),
        F.col("arrival_seq").cast("int"),
        ch.header_ok(F.col("header")).alias("header_ok"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
    )


def price_changes_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Per partner change file, its rows with too many or too few fields, and whether the ingest would fail on it."""
    landed = _landed(spark, folder)
    rows, manifest = parse_change_lines(landed.change_lines())
    wanted = len(CHANGE_COLUMNS)
    counts = rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("fields") > wanted).alias("too_many"),
        F.count_if(F.col("fields") < wanted).alias("too_few"),
    )
    failing = fails_alone(rows, manifest, checkpoint_value(landed.checkpoint_log()))
    return failing.join(counts, "file_name", "left").select(
        "file_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "too_many", "too_few")], "fails"
    )


def malformed_change_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The partner files' lines with too many or too few fields themselves, so that the partner can be shown them."""
    return malformed_lines(_landed(spark, folder).change_lines())


def latest_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Per pipeline name of the log, its most recently written row."""
    return latest_checkpoint_rows(_landed(spark, folder).checkpoint_log())


def upsert_newer_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Full compaction of the feed into the current table: newest version stamp wins, no checkpoints."""
    landed = _landed(spark, folder)
    typed = ch.typed_changes(landed.price_changes()).filter(F.size("problems") == 0)
    incoming = typed.withColumnRenamed("file_name", "_source")
    order = [
        -F.unix_micros("system_timestamp"),
        F.col("_source"),
        -F.unix_micros("updated_at"),
        F.col("price"),
        F.col("item"),
        F.col("currency"),
        F.col("created_at"),
    ]
    return compact_newest(landed.current_prices(), incoming, "id", ITEM_COLUMNS, order)


# ----------------------------------------------------------------------------- ingest decisions


def ingest_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file, what the batch ingest did with it."""
    return planned(_landed(spark, folder)).report


def admitted_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Admitted rows of applied files, typed, with the merge outcome of each."""
    return planned(_landed(spark, folder)).admitted_changes


def late_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows dropped as late by applied and skipped files, with the checkpoint that dropped them."""
    return planned(_landed(spark, folder)).late


def skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files before the failing one that admitted no row."""
    return planned(_landed(spark, folder)).skipped


def first_failing_file(spark: SparkSession, folder: str) -> DataFrame:
    """The first file that stops the ingest, one row per reason."""
    return planned(_landed(spark, folder)).failure


def updates_lost_to_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Items whose final row differs between the default ingest and the admitted-only variant.

    Both runs start from the same stored table, so rows can only differ for ids
    that one of them merged; both tables are cut down to those ids before the
    comparison, and the stored table is never shuffled for it.
    """
    landed = _landed(spark, folder)
    default = planned(landed, ADVANCE_ALL)
    admitted = planned(landed, ADVANCE_ADMITTED)
    touched = []
    for run in (default, admitted):
        if run.any_applied:
            touched.append(run.merge.touched)
    if not touched:
        return spark.createDataFrame(
            [], "id string, price_default decimal(10,2), system_timestamp_default timestamp, "
            "price_admitted decimal(10,2), system_timestamp_admitted timestamp"
        )
    keys = touched[0] if len(touched) == 1 else touched[0].unionByName(touched[1]).distinct()
    keys = small(keys)
    a = default.table.join(keys, "id", "left_semi").select([F.col(c).alias(c + "_d") for c in ITEM_COLUMNS])
    b = admitted.table.join(keys, "id", "left_semi").select([F.col(c).alias(c + "_a") for c in ITEM_COLUMNS])
    joined = a.join(b, F.col("id_d") == F.col("id_a"), "full_outer")
    differs = F.lit(False)
    for c in ITEM_COLUMNS:
        differs = differs | ~F.col(c + "_d").eqNullSafe(F.col(c + "_a"))
    return joined.filter(differs).select(
        F.coalesce("id_d", "id_a").alias("id"),
        F.col("price_d").alias("price_default"),
        F.col("system_timestamp_d").alias("system_timestamp_default"),
        F.col("price_a").alias("price_admitted"),
        F.col("system_timestamp_a").alias("system_timestamp_admitted"),
    )


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per item, each version the batch ingest made current, with the price and currency it replaced.

    Versions come from the applied files in file order; the stored row is the
    first previous version. An item holds at most one admitted row per applied
    file, so the per-item window is bounded by the file count.
    """
    from pyspark.sql.window import Window

    landed = _landed(spark, folder)
    run = planned(landed)
    if not run.any_applied:
        return spark.createDataFrame(
            [], "id string, file_name string, price decimal(10,2), currency string, system_timestamp timestamp, "
            "outcome string, previous_price decimal(10,2), previous_currency string"
        )
    merged = run.merge.outcomes.filter(F.col("outcome").isin("inserted", "updated"))
    stored = landed.current_prices().join(small(run.merge.touched), "id", "left_semi")
    versions = stored.select(
        "id", F.lit(None).cast("string").alias("file_name"), "price", "currency", "system_timestamp",
        F.lit(0).alias("file_seq"), F.lit("stored").alias("outcome"),
    ).unionByName(
        merged.select("id", "file_name", "price", "currency", "system_timestamp", "file_seq", "outcome")
    )
    w = Window.partitionBy("id").orderBy("file_seq")
    return versions.select(
        "id", "file_name", "price", "currency", "system_timestamp", "outcome",
        F.lag("price").over(w).alias("previous_price"),
        F.lag("currency").over(w).alias("previous_currency"),
    ).filter(F.col("outcome") != "stored")


# ----------------------------------------------------------------------------- ingest jobs


# ----------------------------------------------------------------------------- reference data


def valid_currencies(spark: SparkSession, folder: str) -> DataFrame:
    return refreshed(_landed(spark, folder)).valid_currencies


def currency_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return refreshed(_landed(spark, folder)).currency_rejects


def valid_rates(spark: SparkSession, folder: str) -> DataFrame:
    return refreshed(_landed(spark, folder)).valid_rates


def rate_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return refreshed(_landed(spark, folder)).rate_rejects


def failed_rate_fetches(spark: SparkSession, folder: str) -> DataFrame:
    return refreshed(_landed(spark, folder)).failed_fetches


def duplicate_rate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return refreshed(_landed(spark, folder)).duplicate_pairs


def orphan_rates(spark: SparkSession, folder: str) -> DataFrame:
    return refreshed(_landed(spark, folder)).orphans


def reference_refresh_log(spark: SparkSession, folder: str) -> DataFrame:
    return refreshed(_landed(spark, folder)).refresh_log


def rate_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per currency pair, each applied refresh that inserted or changed its rate, with the previous rate."""
    return refreshed(_landed(spark, folder)).rate_changes


def currency_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per currency code, each valid refresh that introduced it or changed its name or symbol."""
    return refreshed(_landed(spark, folder)).currency_changes


def rate_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid refresh, the valid currencies its rate batch left without a rate to NOK."""
    return refreshed(_landed(spark, folder)).rate_coverage()


# ----------------------------------------------------------------------------- conversion


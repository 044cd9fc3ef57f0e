"""Run the service's jobs: ``spark-submit -m priceflow --job all --landed DIR --root DIR``.

Jobs:

- ``currencies``: refresh currencies and rates from the landed answers into ``ROOT/reference``.
- ``batch``: ingest change files into the item store at ``ROOT/items``; files come from a CSV landing
  folder (``--landing``) or from the landed ``price_changes`` / ``change_files`` tables, in name order or
  in the order of ``--files``.
- ``stream``: the same ingest as a file stream over ``--landing``, one file per micro-batch.
- ``view``: publish the NOK view over the stored items and refreshed rates, written to ``ROOT/views``.
- ``all``: currencies, then batch, then view.

With ``--seed-from-landed``, a new item store starts from the landed ``current_prices`` and ``checkpoint_log``.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from priceflow.operators.ingest import order_by_list, order_by_name
from priceflow.plans.ingest_job import DEFAULT_STEP, IngestStopped, run_ingest_in_steps
from priceflow.plans.publish import NOK_VIEW, publish_views
from priceflow.plans.refresh_job import run_refresh, stored_rates
from priceflow.session import configure
from priceflow.sources.change_files import read_change_folder
from priceflow.sources.landed import Landed
from priceflow.sources.tables import ItemStore
from priceflow.streaming.ingest_stream import ingest_stream

log = logging.getLogger("priceflow")


def _store(spark: SparkSession, args, landed: Landed) -> ItemStore:
    root = f"{args.root}/items"
    if args.seed_from_landed:
        store = ItemStore(spark, root, base_table=landed.path("current_prices"))
        if not store.has_log():
            store.import_log(landed.checkpoint_log())
        return store
    return ItemStore(spark, root)


def _batch(spark: SparkSession, args, landed: Landed) -> None:
    store = _store(spark, args, landed)
    if args.landing:
        folder = read_change_folder(spark, args.landing, files=args.files)
        for name in folder.missing:
            log.warning("listed change file %s does not exist; skipped", name)
        rows, manifest = folder.rows, folder.manifest
    else:
        rows, manifest = landed.price_changes(), landed.change_files()
    if args.files:
        ordered, missing = order_by_list(manifest, args.files)
        if not args.landing:
            for r in missing.collect():
                log.warning("listed change file %s does not exist; skipped", r["file_name"])
    else:
        ordered = order_by_name(manifest)
    run_ingest_in_steps(store, rows, ordered, files_per_step=args.files_per_step)


def _view(spark: SparkSession, args, landed: Landed) -> None:
    store = _store(spark, args, landed)
    view = publish_views(store.table(), stored_rates(spark, f"{args.root}/reference"))[NOK_VIEW]
    view.write.mode("overwrite").parquet(f"{args.root}/views/{NOK_VIEW}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="priceflow", description=__doc__.splitlines()[0])
    parser.add_argument("--job", choices=["currencies", "batch", "stream", "view", "all"], default="all")
    parser.add_argument("--landed", required=True, help="folder holding the landed Parquet tables")
    parser.add_argument("--root", required=True, help="shared folder for the tables the jobs write")
    parser.add_argument("--landing", help="folder of landed CSV change files")
    parser.add_argument("--files", nargs="*", help="change files to apply, in this order")
    parser.add_argument("--files-per-step", type=int, default=DEFAULT_STEP, help="publish after so many change files")
    parser.add_argument("--seed-from-landed", action="store_true")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")

    spark = SparkSession.builder.appName(f"priceflow-{args.job}").getOrCreate()
    configure(spark)
    landed = Landed(spark, args.landed)
    status = 0
    if args.job in ("currencies", "all"):
        try:
            run_refresh(landed.currency_responses(), landed.rate_responses(), f"{args.root}/reference")
        except Exception:
            log.exception("reference-data refresh failed")
            status = 1
    if args.job in ("batch", "all"):
        try:
            _batch(spark, args, landed)
        except IngestStopped as stop:
            log.error("ingest stopped at %s; earlier files are applied", stop.file_name)
            status = 1
    if args.job == "stream":
        if not args.landing:
            parser.error("--job stream needs --landing")
        try:
            ingest_stream(spark, _store(spark, args, landed), args.landing, f"{args.root}/stream-checkpoint")
        except Exception as stop:
            log.error("stream stopped: %s", str(stop).splitlines()[0][:300])
            status = 1
    if args.job in ("view", "all"):
        _view(spark, args, landed)
    return status


if __name__ == "__main__":
    sys.exit(main())

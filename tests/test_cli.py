"""The command-line entry point over a tiny landed folder."""

from __future__ import annotations

import os
import tempfile

import test_small_landed
from priceflow.__main__ import main

landed_folder = test_small_landed.folder


def test_all_jobs_write_their_tables(spark, landed_folder):
    root = tempfile.mkdtemp(prefix="cli-", dir="/tmp")
    status = main(["--job", "all", "--landed", landed_folder, "--root", root, "--seed-from-landed"])
    assert status == 1  # the tiny folder's last file fails, which the ingest reports
    for part in ("reference/currencies", "reference/currency_conversion_rates", "items/checkpoint_log",
                 "views/item_prices_nok_view"):
        assert os.path.isdir(os.path.join(root, part)), part
    view = spark.read.parquet(os.path.join(root, "views/item_prices_nok_view")).collect()
    assert [(r["id"], str(r["price"]), r["currency"]) for r in view] == [
        ("aaaaaaaa-0000-0000-0000-000000000001", "1.00", "NOK")
    ]

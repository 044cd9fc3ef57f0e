"""Reference-data refresh: currencies and exchange rates as keyed upserts over ordered refreshes.

Applying batches in refresh order with "insert or overwrite, never delete"
leaves, for every key, its row from the latest batch that holds it. That is
one ``max_by`` aggregation over all batches, so no refresh-by-refresh loop is
needed. The rate step of a refresh is all or nothing: a batch with a repeated
pair, or naming a code the currencies table lacks right after that refresh's
currency step, changes no rate.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.operators.merge import latest_by, upsert
from priceflow.operators.quality import duplicate_keys
from priceflow.session import materialize
from priceflow.operators.reference import (
    currency_documents,
    currency_entries,
    failed_rate_fetches,
    rate_documents,
    rate_entries,
    selected_rate_answers,
)


def currency_table(valid: DataFrame) -> DataFrame:
    """Final currencies after applying every valid batch in ``refresh_id`` order."""
    return latest_by(valid, ["code"], [F.col("refresh_id")], ["name", "symbol"])


def first_listed(valid: DataFrame) -> DataFrame:
    """Per code, the first refresh whose currency step stored it (codes are never deleted)."""
    return valid.groupBy("code").agg(F.min("refresh_id").alias("since"))


def duplicate_pairs(valid_rates: DataFrame) -> DataFrame:
    """Per refresh, currency pairs given by more than one valid rate row."""
    return duplicate_keys(valid_rates, ["refresh_id", "base_currency", "target_currency"])


def orphan_rates(valid_rates: DataFrame, since: DataFrame) -> DataFrame:
    """Valid rate rows naming a code not yet in the currencies table at their refresh.

    ``since`` has one row per code ever listed.
    """
    base = since.select(F.col("code").alias("base_currency"), F.col("since").alias("base_since"))
    target = since.select(F.col("code").alias("target_currency"), F.col("since").alias("target_since"))
    joined = valid_rates.join(base, "base_currency", "left").join(target, "target_currency", "left")
    base_missing = F.col("base_since").isNull() | (F.col("base_since") > F.col("refresh_id"))
    target_missing = F.col("target_since").isNull() | (F.col("target_since") > F.col("refresh_id"))
    return joined.filter(base_missing | target_missing).select(
        "refresh_id",
        "fetched_at",
        "base_currency",
        "target_currency",
        F.when(base_missing & target_missing, F.lit("both"))
        .when(base_missing, F.lit("base"))
        .otherwise(F.lit("target"))
        .alias("missing"),
    )


@dataclass
class Refresh:
    """All steps of a reference-data refresh over landed answers, as lazy frames."""

    currency_responses: DataFrame
    rate_responses: DataFrame
    stored_codes: DataFrame | None = None
    """Codes (``code``) that earlier refreshes left in the currencies table; rates may name them."""

    def prepare(self) -> "Refresh":
        """Materialize the intermediates all steps share, so steps can then run side by side."""
        # Reading each cached property once computes and keeps it.
        self._prepared = (self.currency_checks, self.rate_docs, self.rate_checks)
        return self

    @cached_property
    def currency_docs(self) -> DataFrame:
        return currency_documents(self.currency_responses)

    @cached_property
    def currency_checks(self) -> DataFrame:
        # One row per currency entry of the landed answers: bounded by answers
        # times currencies, and reused by every later step.
        return materialize(currency_entries(self.currency_docs))

    @property
    def valid_currencies(self) -> DataFrame:
        return self.currency_checks.filter(F.col("reason").isNull()).select(
            "refresh_id", "code", "name", "symbol"
        )

    @property
    def currency_rejects(self) -> DataFrame:
        whole = self.currency_docs.filter(~F.col("ok")).select(
            "refresh_id",
            F.lit(None).cast("string").alias("code"),
            F.when(F.col("status") != 200, F.lit("status")).otherwise(F.lit("body")).alias("reason"),
        )
        entries = self.currency_checks.filter(F.col("reason").isNotNull()).select(
            "refresh_id", "code", "reason"
        )
        return whole.unionByName(entries)

    @property
    def currencies(self) -> DataFrame:
        """The currencies table after every refresh."""
        return currency_table(self.valid_currencies)

    @cached_property
    def rate_docs(self) -> DataFrame:
        selected = selected_rate_answers(self.rate_responses, self.valid_currencies)
        return materialize(rate_documents(selected))

    @cached_property
    def rate_checks(self) -> DataFrame:
        # One row per rate entry of the selected answers (answers times
        # currencies); materialized so the JSON helper runs once.
        return materialize(rate_entries(self.rate_docs))

    @property
    def valid_rates(self) -> DataFrame:
        return self.rate_checks.filter(F.col("reason").isNull()).select(
            "refresh_id", "fetched_at", "base_currency", "target_currency", "exchange_rate"
        )

    @property
    def rate_rejects(self) -> DataFrame:
        return self.rate_checks.filter(F.col("reason").isNotNull()).select(
            "refresh_id", "fetched_at", "base_currency", "target_currency", "reason"
        )

    @property
    def failed_fetches(self) -> DataFrame:
        return failed_rate_fetches(self.rate_docs)

    @property
    def duplicate_pairs(self) -> DataFrame:
        return duplicate_pairs(self.valid_rates)

    @property
    def orphans(self) -> DataFrame:
        since = first_listed(self.valid_currencies)
        if self.stored_codes is not None:
            before_all = self.stored_codes.select("code", F.lit(-(2**63)).cast("bigint").alias("since"))
            since = since.unionByName(before_all).groupBy("code").agg(F.min("since").alias("since"))
        return orphan_rates(self.valid_rates, since)

    @property
    def refresh_log(self) -> DataFrame:
        """Per currency answer: whether it was valid, entry counts and the rate step's outcome."""
        docs = self.currency_docs.select("refresh_id", "ok")
        checks = self.currency_checks.groupBy("refresh_id").agg(
            F.count_if(F.col("reason").isNull()).alias("valid_n"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected_n"),
        )
        rates = self.valid_rates.groupBy("refresh_id").agg(F.count(F.lit(1)).alias("rate_n"))
        dup = self.duplicate_pairs.select("refresh_id").distinct().withColumn("dup", F.lit(True))
        orphan = self.orphans.select("refresh_id").distinct().withColumn("orphan", F.lit(True))
        joined = (
            docs.join(checks, "refresh_id", "left")
            .join(rates, "refresh_id", "left")
            .join(dup, "refresh_id", "left")
            .join(orphan, "refresh_id", "left")
        )
        ok = F.col("ok")
        return joined.select(
            "refresh_id",
            ok.alias("currency_ok"),
            F.when(ok, F.coalesce("valid_n", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("currencies_valid"),
            F.when(ok, F.coalesce("rejected_n", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("currencies_rejected"),
            F.coalesce("rate_n", F.lit(0)).cast("bigint").alias("rate_rows"),
            F.when(~ok, F.lit("not_run"))
            .when(F.col("dup").isNotNull(), F.lit("duplicate"))
            .when(F.col("orphan").isNotNull(), F.lit("orphan"))
            .otherwise(F.lit("applied"))
            .alias("rate_outcome"),
        )

    @property
    def accepted_rates(self) -> DataFrame:
        """Valid rate rows of refreshes whose rate batch was applied."""
        rejected = self.duplicate_pairs.select("refresh_id").unionByName(
            self.orphans.select("refresh_id")
        ).distinct()
        return self.valid_rates.join(rejected, "refresh_id", "left_anti")

    @property
    def rate_changes(self) -> DataFrame:
        """Per pair, each applied refresh that inserted or changed its rate, with the rate it replaced.

        A pair appears at most once per refresh, so each pair's window holds at
        most one row per refresh.
        """
        from pyspark.sql.window import Window

        w = Window.partitionBy("base_currency", "target_currency").orderBy("refresh_id")
        rows = self.accepted_rates.select(
            "refresh_id", "base_currency", "target_currency", "exchange_rate",
            F.lag("exchange_rate").over(w).alias("previous_rate"),
        )
        return rows.filter(
            F.col("previous_rate").isNull() | (F.col("previous_rate") != F.col("exchange_rate"))
        ).select("refresh_id", "base_currency", "target_currency", "previous_rate", "exchange_rate")

    @property
    def currency_changes(self) -> DataFrame:
        """Per code, each valid refresh that introduced it or changed its name or symbol."""
        from pyspark.sql.window import Window

        w = Window.partitionBy("code").orderBy("refresh_id")
        rows = self.valid_currencies.select(
            "refresh_id", "code", "name", "symbol",
            F.lag("name").over(w).alias("previous_name"),
            F.lag("symbol").over(w).alias("previous_symbol"),
            F.lag("refresh_id").over(w).alias("previous_refresh"),
        )
        changed = (
            F.col("previous_refresh").isNull()
            | ~F.col("name").eqNullSafe(F.col("previous_name"))
            | ~F.col("symbol").eqNullSafe(F.col("previous_symbol"))
        )
        return rows.filter(changed).select(
            "refresh_id", "code", "previous_name", "name", "previous_symbol", "symbol"
        )

    def rate_coverage(self, target: str = "NOK") -> DataFrame:
        """Per valid refresh, each valid currency whose own rate batch gave no valid rate to ``target``.

        ``batch_applied`` tells whether that refresh's rates were applied at all;
        ``stored_rate`` whether the rates table holds a rate to ``target`` for the
        code after that refresh (an earlier one may still be in force).
        """
        to_target = self.valid_rates.filter(F.col("target_currency") == F.lit(target))
        missing = self.valid_currencies.join(
            to_target.select("refresh_id", F.col("base_currency").alias("code")).distinct(),
            ["refresh_id", "code"],
            "left_anti",
        )
        applied = self.refresh_log.select(
            "refresh_id", (F.col("rate_outcome") == "applied").alias("batch_applied")
        )
        first_stored = (
            self.accepted_rates.filter(F.col("target_currency") == F.lit(target))
            .groupBy(F.col("base_currency").alias("code"))
            .agg(F.min("refresh_id").alias("_since"))
        )
        return (
            missing.join(applied, "refresh_id", "left")
            .join(first_stored, "code", "left")
            .select(
                "refresh_id",
                "code",
                "name",
                "batch_applied",
                F.coalesce(F.col("_since") <= F.col("refresh_id"), F.lit(False)).alias("stored_rate"),
            )
        )

    @property
    def rates(self) -> DataFrame:
        """The exchange-rate table after every refresh, one row per pair."""
        return latest_by(
            self.accepted_rates,
            ["base_currency", "target_currency"],
            [F.col("refresh_id")],
            ["exchange_rate"],
        )

    def currencies_over(self, stored: DataFrame) -> DataFrame:
        """The stored currencies with these refreshes applied; codes they lack stay."""
        return upsert(stored, self.currencies, ["code"])

    def rates_over(self, stored: DataFrame) -> DataFrame:
        """The stored rates with these refreshes applied; pairs they lack, and all pairs after a rejected batch, stay."""
        return upsert(stored, self.rates, ["base_currency", "target_currency"])

    def rates_in_force(self, target: str = "NOK") -> DataFrame:
        """Per base currency, which rate to ``target`` was in force when: ``base_currency, exchange_rate, since, until``.

        At any instant the greatest refresh fetched by then counts. ``until`` is exclusive, and null for the last rate.
        """
        from pyspark.sql.window import Window

        fetched = self.currency_responses.select("refresh_id", F.col("fetched_at").alias("since"))
        rates = self.accepted_rates.filter(F.col("target_currency") == F.lit(target)).select(
            "refresh_id", "base_currency", "exchange_rate"
        )
        # A base has at most one such rate per refresh, so its windows are bounded by the number of refreshes.
        by_time = Window.partitionBy("base_currency").orderBy("since")
        latest = rates.join(fetched, "refresh_id").groupBy("base_currency", "since").agg(
            F.max(F.struct("refresh_id", "exchange_rate")).alias("latest")
        )
        return latest.select(
            "base_currency",
            F.max("latest").over(by_time)["exchange_rate"].alias("exchange_rate"),
            "since",
            F.lead("since").over(by_time).alias("until"),
        )

"""Flatten and validate landed currency-list and exchange-rate answers.

Currency documents are parsed as variants, which keep strings exact; a repeated
top-level key makes a document invalid. Rate documents keep their numbers as written (see
:mod:`priceflow.functions.json_numbers`) and are typed in Spark. Each function
returns both the rows that pass and what is dropped, with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceflow.functions.conform import DECIMAL_PATTERN, decimal_of
from priceflow.functions.json_numbers import member_entries, single_object
from priceflow.operators.merge import small
from priceflow.schemas import RATE_TYPE

# ----------------------------------------------------------------------------- currencies

def currency_documents(responses: DataFrame) -> DataFrame:
    """Per response: ``refresh_id``, ``fetched_at``, ``status``, ``doc`` (variant) and ``ok``.

    A response is ok when its status is 200 and its body is one JSON object
    without repeated top-level keys.
    """
    doc = F.when(F.col("status") == 200, F.try_parse_json(single_object(F.col("body"))))
    return responses.select("refresh_id", "fetched_at", "status", doc.alias("doc")).withColumn(
        "ok",
        F.coalesce(F.schema_of_variant("doc").startswith("OBJECT"), F.lit(False)),
    )


def currency_entries(documents: DataFrame) -> DataFrame:
    """One row per top-level entry of each ok document, with the first reason it is invalid."""
    entries = documents.filter("ok").select(
        "refresh_id",
        F.explode(F.col("doc").try_cast("map<string,variant>")).alias("code", "value"),
    )
    value_type = F.schema_of_variant("value")
    name = F.try_variant_get("value", "$.name", "variant")
    symbol = F.try_variant_get("value", "$.symbol", "variant")
    name_type = F.schema_of_variant(name)
    symbol_type = F.schema_of_variant(symbol)
    reason = (
        F.when(F.coalesce(~value_type.startswith("OBJECT"), F.lit(True)), F.lit("not_object"))
        .when(name.isNull(), F.lit("name_missing"))
        .when(name_type != F.lit("STRING"), F.lit("name_not_text"))
        .when(F.try_variant_get(name, "$", "string") == F.lit(""), F.lit("name_empty"))
        .when(symbol.isNull(), F.lit("symbol_missing"))
        .when(~symbol_type.isin("STRING", "VOID"), F.lit("symbol_not_text"))
    )
    return entries.select(
        "refresh_id",
        "code",
        F.try_variant_get(name, "$", "string").alias("name"),
        F.when(symbol_type == F.lit("STRING"), F.try_variant_get(symbol, "$", "string")).alias("symbol"),
        reason.alias("reason"),
    )


# ----------------------------------------------------------------------------- rates

def _sign_of_decimal_text(text: Column) -> Column:
    """-1, 0 or 1 for a decimal text, read exactly from its digits."""
    mantissa = F.regexp_extract(text, r"^[+-]?([0-9]*\.?[0-9]*)", 1)
    return (
        F.when(~mantissa.rlike("[1-9]"), F.lit(0))
        .when(text.startswith("-"), F.lit(-1))
        .otherwise(F.lit(1))
    )


def selected_rate_answers(rate_responses: DataFrame, valid_codes: DataFrame) -> DataFrame:
    """Rate answers of refreshes with a valid currency list, for bases valid in that refresh.

    ``valid_codes`` (``refresh_id``, ``code``) grows with refreshes times
    currencies, so it is broadcast only after a size check.
    """
    keys = valid_codes.select("refresh_id", F.col("code").alias("base_currency")).distinct()
    return rate_responses.join(small(keys), ["refresh_id", "base_currency"], "left_semi")


def rate_documents(selected: DataFrame) -> DataFrame:
    """Selected answers with ``usable`` and the ``rates`` entries of usable ones."""
    parsed = member_entries(F.col("body"), "rates")
    staged = selected.select(
        "refresh_id",
        "fetched_at",
        "base_currency",
        "status",
        F.when(F.col("status") == 200, parsed).alias("parsed"),
    )
    return staged.select(
        "refresh_id",
        "fetched_at",
        "base_currency",
        "status",
        F.coalesce(F.col("parsed.ok"), F.lit(False)).alias("usable"),
        F.col("parsed.entries").alias("entries"),
    )


def failed_rate_fetches(documents: DataFrame) -> DataFrame:
    """Selected answers that yield no rates: ``status`` when not 200, else ``body``."""
    return documents.filter(~F.col("usable")).select(
        "refresh_id",
        "fetched_at",
        "base_currency",
        "status",
        F.when(F.col("status") != 200, F.lit("status")).otherwise(F.lit("body")).alias("reason"),
    )


def rate_entries(documents: DataFrame) -> DataFrame:
    """One row per rates entry of each usable answer, typed, with the first reason it is invalid."""
    entries = documents.filter("usable").select(
        "refresh_id", "fetched_at", "base_currency", F.explode("entries").alias("e")
    )
    text = F.col("e.text")
    is_number = (F.col("e.kind") == "number") | (
        (F.col("e.kind") == "string") & text.rlike(DECIMAL_PATTERN)
    )
    rate = F.when(is_number, decimal_of(text, RATE_TYPE.precision, RATE_TYPE.scale, trim=False))
    # A bare Infinity token is a number beyond every bound; NaN is no number.
    infinite = F.col("e.kind") == "infinity"
    sign = F.when(infinite, F.when(text.startswith("-"), F.lit(-1)).otherwise(F.lit(1))).otherwise(
        _sign_of_decimal_text(text)
    )
    reason = (
        F.when(~is_number & ~infinite, F.lit("not_number"))
        .when(sign <= 0, F.lit("not_positive"))
        .when(rate.isNull(), F.lit("too_large"))
        .when(rate == 0, F.lit("rounds_to_zero"))
    )
    return entries.select(
        "refresh_id",
        "fetched_at",
        "base_currency",
        F.col("e.key").alias("target_currency"),
        rate.alias("exchange_rate"),
        reason.alias("reason"),
    )

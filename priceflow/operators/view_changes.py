"""What a change of items and rates changes in the converted prices, without converting every item.

A converted price depends on one item row and one rate. So only items that an ingest touched and items in a currency whose
rate changed are converted, each with its old and its new row and rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceflow.operators.convert import converted
from priceflow.operators.merge import small

_COMPARED = ["item", "price", "currency"]


def paired_rates(before: DataFrame, after: DataFrame, target: str) -> DataFrame:
    """Each base currency with its rate to ``target`` before and after, null where it had or has none."""
    old, new = (
        rates.filter(F.col("target_currency") == target).select("base_currency", F.col("exchange_rate").alias(name))
        for rates, name in ((before, "rate_before"), (after, "rate_after"))
    )
    return old.join(new, "base_currency", "full_outer")


def view_changes(
    items_before: DataFrame, items_after: DataFrame, touched: DataFrame, rates_before: DataFrame, rates_after: DataFrame, target: str = "NOK"
) -> DataFrame:
    """The rows of the view in ``target`` that are new or differ, as they are now, with the price before and the reason.

    ``touched`` holds the ids whose item row may have changed. ``reason`` is ``new``, ``item`` (its item, price or currency
    changed) or ``rate``. Nulls equal each other. Items are never deleted.
    """
    rates = paired_rates(rates_before, rates_after, target)
    keys = small(touched)

    # Touched items: the old row beside the new one, each with the rate of its own currency.
    old = items_before.join(keys, "id", "left_semi").select("id", F.struct(*_COMPARED).alias("old"))
    new = items_after.join(keys, "id", "left_semi").select("id", F.struct(*_COMPARED).alias("new"))
    was = small(rates.select(F.col("base_currency").alias("_was"), "rate_before"))
    now = small(rates.select(F.col("base_currency").alias("_now"), "rate_after"))
    own = (
        new.join(old, "id", "left")
        .join(was, F.col("old.currency") == F.col("_was"), "left")
        .join(now, F.col("new.currency") == F.col("_now"), "left")
        .select("id", "new", "old", "rate_before", "rate_after")
    )

    # All others kept their row, so they matter only if their rate changed; they are read once and not shuffled.
    changed = small(rates.filter(~F.col("rate_before").eqNullSafe(F.col("rate_after"))))
    row = F.struct(*_COMPARED)
    others = (
        items_after.join(keys, "id", "left_anti")
        .join(changed, F.col("currency") == F.col("base_currency"))
        .select("id", row.alias("new"), row.alias("old"), "rate_before", "rate_after")
    )

    def shown(side: str, rate: str) -> tuple[Column, Column]:
        return converted(F.col(f"{side}.price"), F.col(rate)), F.when(F.col(rate).isNotNull(), F.lit(target))

    price, currency = shown("new", "rate_after")
    price_before, currency_before = shown("old", "rate_before")
    same = F.col("new.item").eqNullSafe(F.col("old.item")) & price.eqNullSafe(price_before) & currency.eqNullSafe(currency_before)
    reason = F.when(F.col("old").isNull(), "new").when(~F.col("new").eqNullSafe(F.col("old")), "item").otherwise("rate")
    return (
        own.unionByName(others)
        .filter(F.col("old").isNull() | ~same)
        .select("id", "new.item", price.alias("price"), currency.alias("currency"), price_before.alias("price_before"), reason.alias("reason"))
    )

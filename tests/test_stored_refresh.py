"""Refreshes applied one by one to stored tables, and prices converted at the rate of their time."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from priceflow.operators.refresh import Refresh
from priceflow.schemas import CURRENCY_RESPONSES, RATE_RESPONSES

T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)

# The answers are made up for the tests. Refresh -> codes listed (None: the answer failed) and rates given by each base.
LISTED = {1: ["NOK", "EUR", "OLD"], 2: ["NOK", "EUR"], 3: None, 4: ["NOK", "EUR", "USD"], 5: ["NOK", "EUR"]}
GIVEN = {
    1: {"EUR": {"NOK": 11}, "OLD": {"NOK": 2}},
    2: {"EUR": {"NOK": 12, "OLD": 3}},  # OLD is no longer listed, but still stored
    3: {"EUR": {"NOK": 99}},
    4: {"EUR": {"NOK": 13, "XXX": 1}, "USD": {"NOK": 10}},  # XXX is unknown: no rate of this refresh counts
    5: {"EUR": {"NOK": 14}},
}


def answers(spark, refreshes):
    lists, rates = [], []
    for n in refreshes:
        at, codes = T0 + dt.timedelta(days=n), LISTED[n]
        body = json.dumps({code: {"name": f"{code} {n}", "symbol": None} for code in codes or []})
        lists.append((n, at, 200 if codes else 503, body))
        rates += [(n, base, at, 200, json.dumps({"base": base, "rates": given})) for base, given in GIVEN[n].items()]
    return spark.createDataFrame(lists, CURRENCY_RESPONSES), spark.createDataFrame(rates, RATE_RESPONSES)


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_later_refresh_fetched_earlier_wins_from_the_start(spark):
    lists, rates = answers(spark, [1, 2])
    swapped = lists.selectExpr("refresh_id", "CASE refresh_id WHEN 1 THEN timestamp'2025-03-09' ELSE timestamp'2025-03-05' END AS fetched_at", "status", "body")
    periods = Refresh(swapped, rates).rates_in_force("NOK").filter("base_currency = 'EUR'").orderBy("since").collect()
    assert [int(p["exchange_rate"]) for p in periods] == [12, 12]

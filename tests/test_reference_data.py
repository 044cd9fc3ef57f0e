"""Currency and rate validation, refresh semantics and price conversion on hand-built answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from priceflow.operators.reference import currency_documents, currency_entries
from priceflow.operators.refresh import Refresh
from priceflow.schemas import CURRENCY_RESPONSES, ITEM_PRICES, RATE_RESPONSES

T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


# The currency and rate answers in these tests are made up for the tests.


def currency_answers(spark, *answers):
    return spark.createDataFrame(
        [(rid, T0 + dt.timedelta(days=rid), status, body) for rid, status, body in answers], CURRENCY_RESPONSES
    )


def rate_answers(spark, *answers):
    return spark.createDataFrame(
        [(rid, base, T0 + dt.timedelta(days=rid), status, body) for rid, base, status, body in answers],
        RATE_RESPONSES,
    )


def test_currency_entry_validation(spark):
    body = (
        '{"EUR": {"name": "Euro", "symbol": "\\u20ac"}, "NOK": {"name": "  Krone  ", "symbol": null, "extra": 1},'
        ' "A1": {"name": null, "symbol": "a"}, "A2": {"name": 710, "symbol": "a"}, "A3": {"symbol": "a"},'
        ' "A4": {"name": "", "symbol": "a"}, "A5": {"name": "x"}, "A6": {"name": "x", "symbol": 3},'
        ' "A7": "n/a", "A8": null}'
    )
    r = Refresh(
        currency_answers(spark, (1, 200, body), (2, 503, "<html>"), (3, 200, '{"EUR": {"name": "E", "symb'),
                         (4, 200, '{"X": {"name": "a", "symbol": null}, "X": {"name": "b", "symbol": null}}')),
        rate_answers(spark),
    )
    valid = {row["code"]: (row["name"], row["symbol"]) for row in r.valid_currencies.collect()}
    assert valid == {"EUR": ("Euro", "€"), "NOK": ("  Krone  ", None)}
    rejects = {(row["refresh_id"], row["code"]): row["reason"] for row in r.currency_rejects.collect()}
    assert rejects == {
        (1, "A1"): "name_not_text",
        (1, "A2"): "name_not_text",
        (1, "A3"): "name_missing",
        (1, "A4"): "name_empty",
        (1, "A5"): "symbol_missing",
        (1, "A6"): "symbol_not_text",
        (1, "A7"): "not_object",
        (1, "A8"): "not_object",
        (2, None): "status",
        (3, None): "body",
        (4, None): "body",
    }


def test_currency_body_is_one_object_whose_own_keys_differ(spark):
    # Made-up bodies.
    entry = '{"name": "Euro", "symbol": "€"}'
    bodies = {
        1: '{"EUR": %s}' % entry,
        2: '{"EUR": %s} trailing' % entry,
        3: '{"EUR": %s}{"SEK": %s}' % (entry, entry),
        4: '{"EUR": %s, "EUR": %s}' % (entry, entry),
        5: '{"EUR": {"name": "old", "name": "Euro", "symbol": "€"}}',
        6: '{"EUR": {"name": 5e0, "symbol": "€"}}',
        7: '[%s]' % entry,
        8: '{"EUR": {"name": NaN, "symbol": "€"}}',
        9: None,
    }
    responses = spark.createDataFrame(
        [(k, None, 200, body) for k, body in bodies.items()], "refresh_id long, fetched_at timestamp, status int, body string"
    )
    documents = currency_documents(responses)
    assert sorted(r[0] for r in documents.filter("ok").select("refresh_id").collect()) == [1, 5, 6]
    found = {r["refresh_id"]: (r["name"], r["symbol"], r["reason"]) for r in currency_entries(documents).collect()}
    assert found[1] == found[5] == ("Euro", "€", None)
    assert found[6][2] == "name_not_text"


def test_rate_validation_keeps_written_digits(spark):
    currencies = '{"NOK": {"name": "Krone", "symbol": "kr"}, "EUR": {"name": "Euro", "symbol": null}}'
    body = (
        '{"base": "EUR", "rates": {"A": 0, "B": -1, "C": "x", "D": null, "E": NaN, "F": 5.5e-05, "G": "2.5",'
        ' "H": 0.004999999999999999999, "I": 1000000, "J": 999999.' + "9" * 25 + ', "K": 1e-30,'
        ' "L": true, "M": 2.495878599419297e-06, "N": [1], "O": -1e-30, "P": "1e3",'
        ' "Q": Infinity, "R": -Infinity, "S": 1e-2000000000, "T": 1e2000000000, "U": 1e-99999999999}}'
    )
    r = Refresh(currency_answers(spark, (1, 200, currencies)), rate_answers(spark, (1, "EUR", 200, body)))
    valid = {row["target_currency"]: row["exchange_rate"] for row in r.valid_rates.collect()}
    assert valid == {
        "F": Decimal("0.000055000000000000000"),
        "G": Decimal("2.500000000000000000000"),
        "H": Decimal("0.004999999999999999999"),
        "M": Decimal("0.000002495878599419297"),
        "P": Decimal("1000.000000000000000000000"),
    }
    rejects = {row["target_currency"]: row["reason"] for row in r.rate_rejects.collect()}
    assert rejects == {
        "A": "not_positive", "B": "not_positive", "C": "not_number", "D": "not_number", "E": "not_number",
        "I": "too_large", "J": "too_large", "K": "rounds_to_zero", "L": "not_number", "N": "not_number",
        "O": "not_positive", "Q": "too_large", "R": "not_positive", "S": "rounds_to_zero", "T": "too_large", "U": "rounds_to_zero",
    }


def test_failed_fetch_keeps_old_rates_and_other_bases_load(spark):
    currencies = '{"NOK": {"name": "Krone", "symbol": "kr"}, "EUR": {"name": "Euro", "symbol": null}}'
    r = Refresh(
        currency_answers(spark, (1, 200, currencies), (2, 200, currencies)),
        rate_answers(
            spark,
            (1, "EUR", 200, '{"rates": {"NOK": 11.5}}'),
            (1, "NOK", 200, '{"rates": {"EUR": 0.087}}'),
            (2, "EUR", 500, "oops"),
            (2, "NOK", 200, '{"rates": {"EUR": 0.09}}'),
            (2, "XXX", 200, '{"rates": {"EUR": 1}}'),
        ),
    )
    rates = {(row["base_currency"], row["target_currency"]): row["exchange_rate"] for row in r.rates.collect()}
    assert rates == {("EUR", "NOK"): Decimal("11.5"), ("NOK", "EUR"): Decimal("0.09")}
    failed = [(row["refresh_id"], row["base_currency"], row["reason"]) for row in r.failed_fetches.collect()]
    assert failed == [(2, "EUR", "status")]


def test_orphan_or_duplicate_rejects_whole_batch_but_currency_step_stays(spark):
    first = '{"NOK": {"name": "Krone", "symbol": "kr"}, "EUR": {"name": "Euro", "symbol": "e"}}'
    second = '{"NOK": {"name": "Krone", "symbol": null}, "EUR": {"name": "Euro", "symbol": "e"}}'
    r = Refresh(
        currency_answers(spark, (1, 200, first), (2, 200, second), (3, 200, first)),
        rate_answers(
            spark,
            (1, "EUR", 200, '{"rates": {"NOK": 11}}'),
            (2, "EUR", 200, '{"rates": {"NOK": 12, "XXX": 1}}'),
            (3, "EUR", 200, '{"rates": {"NOK": 13}}'),
            (3, "EUR", 200, '{"rates": {"NOK": 14}}'),
        ),
    )
    log = {row["refresh_id"]: row["rate_outcome"] for row in r.refresh_log.collect()}
    assert log == {1: "applied", 2: "orphan", 3: "duplicate"}
    assert [row["exchange_rate"] for row in r.rates.collect()] == [Decimal("11")]
    assert {row["code"]: row["symbol"] for row in r.currencies.collect()} == {"NOK": "kr", "EUR": "e"}
    orphans = [(row["target_currency"], row["missing"]) for row in r.orphans.collect()]
    assert orphans == [("XXX", "target")]


def test_null_symbol_overwrites_and_absent_codes_stay(spark):
    first = '{"NOK": {"name": "Krone", "symbol": "kr"}, "OLD": {"name": "Old", "symbol": "o"}}'
    second = '{"NOK": {"name": "krone", "symbol": null}}'
    r = Refresh(currency_answers(spark, (1, 200, first), (2, 200, second)), rate_answers(spark))
    assert {row["code"]: (row["name"], row["symbol"]) for row in r.currencies.collect()} == {
        "NOK": ("krone", None),
        "OLD": ("Old", "o"),
    }


def _items(spark, *rows):
    return spark.createDataFrame(
        [(i, "thing", Decimal(p), c, T0, T0, T0) for i, p, c in rows], ITEM_PRICES
    )


def test_rate_and_currency_changes(spark):
    first = '{"NOK": {"name": "Krone", "symbol": "kr"}, "EUR": {"name": "Euro", "symbol": null}}'
    renamed = '{"NOK": {"name": "Krone (new)", "symbol": "kr"}, "EUR": {"name": "Euro", "symbol": null}}'
    r = Refresh(
        currency_answers(spark, (1, 200, first), (2, 200, first), (3, 200, renamed)),
        rate_answers(
            spark,
            (1, "EUR", 200, '{"rates": {"NOK": 11.5}}'),
            (2, "EUR", 200, '{"rates": {"NOK": 11.5}}'),
            (3, "EUR", 200, '{"rates": {"NOK": 11.6, "EUR": 1}}'),
        ),
    )
    changes = sorted(tuple(row) for row in r.rate_changes.collect())
    assert changes == [
        (1, "EUR", "NOK", None, Decimal("11.5")),
        (3, "EUR", "EUR", None, Decimal("1")),
        (3, "EUR", "NOK", Decimal("11.5"), Decimal("11.6")),
    ]
    renames = sorted(tuple(row) for row in r.currency_changes.collect())
    assert renames == [
        (1, "EUR", None, "Euro", None, None),
        (1, "NOK", None, "Krone", None, "kr"),
        (3, "NOK", "Krone", "Krone (new)", "kr", "kr"),
    ]


def test_rate_coverage(spark):
    both = '{"NOK": {"name": "Krone", "symbol": "kr"}, "EUR": {"name": "Euro", "symbol": null}}'
    r = Refresh(
        currency_answers(spark, (1, 200, both), (2, 200, both)),
        rate_answers(
            spark,
            (1, "EUR", 200, '{"rates": {"NOK": 11.5}}'),
            (1, "NOK", 200, '{"rates": {"NOK": 1}}'),
            (2, "EUR", 500, "down"),
            (2, "NOK", 200, '{"rates": {"NOK": 1}}'),
        ),
    )
    got = sorted(tuple(row) for row in r.rate_coverage().collect())
    assert got == [(2, "EUR", "Euro", True, True)]


# Made-up rate values for the test: exponent forms, long decimals, text, tokens and out-of-range numbers.
TRICKY_VALUES = [
    "1", "0", "-1", "11.505", "5.5e-05", "2.495878599419297e-06", "0.004999999999999999999",
    "0.0000000000000000000005", "0.0000000000000000000004", "999999.9999999999999999995", "1000000", "1e6",
    "1E-3", '"2.5"', '"x"', '"1e3"', "null", "true", "[1]", '{"a": 1}', "NaN", "Infinity", "-Infinity",
    "123456.123456789012345678901234", "-0.0",
]


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.sampled_from(TRICKY_VALUES), min_size=1, max_size=8))
def test_rate_values_match_the_model(spark, values):
    import json

    import model

    body = "{" + '"rates": {' + ", ".join(f'"T{i}": {v}' for i, v in enumerate(values)) + "}}"
    currencies = '{"EUR": {"name": "Euro", "symbol": null}}'
    r = Refresh(currency_answers(spark, (1, 200, currencies)), rate_answers(spark, (1, "EUR", 200, body)))
    got = {row["target_currency"]: (row["exchange_rate"], None) for row in r.valid_rates.collect()}
    got.update({row["target_currency"]: (None, row["reason"]) for row in r.rate_rejects.collect()})
    usable, entries = model.rate_entries(body)
    assert usable and json.loads(body, parse_constant=lambda t: t)
    assert got == {k: model.rate_value(kind, text) for k, kind, text in entries}

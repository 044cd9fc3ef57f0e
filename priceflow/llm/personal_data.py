"""Personal data in texts, found and masked with built-in functions alone.

Regular expressions propose spans; checks confirm them (Luhn for card numbers, mod 97 for bank accounts,
part values for addresses, digit counts for phone numbers); context words nearby adjust the score. Text never
leaves the JVM, and there is no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceflow.llm.rows import texts

SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"
CONTEXT_CHARACTERS = 40


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_address(value: Column) -> Column:
    """Four parts of at most 255, leading zeros allowed."""
    return F.forall(F.split(value, "[.]"), lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def is_card(value: Column) -> Column:
    """13 to 19 digits whose Luhn sum is a multiple of 10."""
    number = F.reverse(digits(value))

    def weight(place: Column) -> Column:
        digit = F.ascii(F.substr(number, place, F.lit(1))) - 48
        return F.when(place % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    total = F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), lambda done, place: done + weight(place))
    return F.when(F.length(number).between(13, 19), total % 10 == 0).otherwise(False)


def is_phone(value: Column) -> Column:
    return F.length(digits(value)).between(9, 15)


def is_account(value: Column) -> Column:
    """Letters as 10 to 35, country and check digits last: the number leaves 1 when divided by 97."""
    account = F.regexp_replace(value, " ", "")
    moved = F.concat(F.substr(account, F.lit(5)), F.substr(account, F.lit(1), F.lit(4)))
    rest = F.aggregate(
        F.split(moved, ""),
        F.lit(0),
        lambda done, sign: F.when(sign == "", done)
        .when(sign >= "A", (done * 100 + F.ascii(sign) - 55) % 97)
        .otherwise((done * 10 + F.ascii(sign) - 48) % 97),
    )
    return rest == 1


def any_value(value: Column) -> Column:
    return F.lit(True)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data; spans that score below ``least_score`` are dropped."""

    name: str
    pattern: str
    check: Callable[[Column], Column]
    score: float
    context: str
    least_score: float = 0.0


# Possessive quantifiers, and the conditions on where a match may start, only keep long runs of characters
# from being read again and again; the spans are those of the plain patterns.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        any_value,
        0.9,
        "mail|contact|write|kontakt",
    ),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", is_address, 0.6, "ip|host|server|login"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){12,}+", is_card, 0.8, "card|visa|credit|karte|tarjeta|carte"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", is_phone, 0.6, "phone|call|tel|mobile|fax"),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}+|(?: [A-Z0-9]{4}){2,7}+(?: [A-Z0-9]{1,3})?+)(?![A-Za-z0-9])",
        is_account,
        0.9,
        "iban|account|bank|konto|cuenta|compte",
    ),
    Kind(
        "social_security",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        any_value,
        0.4,
        "ssn|social security",
        least_score=0.5,
    ),
)


def proposed(text: Column, pattern: str) -> Column:
    """The matches of a pattern, and the sizes of the pieces of text between them.

    Java cuts a text at the same matches that the extraction returns, so each match starts after the pieces and
    matches before it. Texts without a match are only searched once.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    return F.when(text.rlike(pattern), F.struct(matches.alias("matches"), gaps.alias("gaps")))


def confirmed(text: Column, found: Column, kind: Kind) -> Column:
    """The spans of the matches that pass the kind's check, with their scores."""

    def total(sizes: Column) -> Column:
        return F.aggregate(sizes, F.lit(0), lambda done, size: done + size)

    def span(match: Column) -> Column:
        before = F.transform(F.slice(found["matches"], 1, match["place"]), F.length)
        start = total(F.slice(found["gaps"], 1, match["place"] + 1)) + total(before)
        return F.struct(start.alias("start"), (start + F.length(match["value"])).alias("end"))

    def scored(place: Column) -> Column:
        first = F.greatest(place["start"] - CONTEXT_CHARACTERS, F.lit(0))
        nearby = F.lower(F.substr(text, first + 1, place["start"] - first)).rlike(rf"\b(?:{kind.context})")
        score = F.lit(kind.score) + F.when(nearby, 0.1).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), place["start"].alias("start"), place["end"].alias("end"), score.alias("score"))

    matches = F.transform(found["matches"], lambda value, place: F.struct(value.alias("value"), place.alias("place")))
    passed = F.filter(matches, lambda match: kind.check(match["value"]))
    spans = F.transform(F.transform(passed, span), scored)
    return F.coalesce(F.filter(spans, lambda place: place["score"] >= kind.least_score), F.array().cast(SPANS))


def with_spans(rows: DataFrame, text: str, into: str) -> DataFrame:
    """``rows`` with a column of all spans, by kind in the order of ``KINDS`` and then by start."""
    names = {kind.name: f"{into}_{kind.name}" for kind in KINDS}
    rows = rows.withColumns({names[kind.name]: proposed(F.col(text), kind.pattern) for kind in KINDS})
    spans = F.concat(*(confirmed(F.col(text), F.col(names[kind.name]), kind) for kind in KINDS))
    return rows.withColumn(into, spans).drop(*names.values())


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, spans`` of every row: kind, start, end (exclusive) and score of each piece of personal data.

    Offsets count characters of the whole text. A null or empty text has no spans; repeated rows stay repeated.
    """
    return with_spans(texts(docs, id_column, text_column), "text", "spans").select("doc_id", "spans")


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets; a null text stays null.

    Where spans overlap, the first one names the stretch. All other columns are kept.
    """
    own, spans = "_masked_text", "_masked_spans"
    rows = with_spans(docs.withColumn(own, F.col(text_column).cast("string")), own, spans)
    in_order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state: Column, span: Column) -> Column:
        piece = F.concat(state["done"], F.substr(own, state["at"] + 1, span["start"] - state["at"]), F.lit("<"), span["kind"], F.lit(">"))
        inside = span["start"] < state["at"]
        return F.struct(
            F.when(inside, state["done"]).otherwise(piece).alias("done"), F.greatest(state["at"], -span["end"]).alias("at")
        )

    masked = F.aggregate(in_order, start, step, lambda state: F.concat(state["done"], F.substr(own, state["at"] + 1)))
    text = F.when(F.size(spans) > 0, masked).otherwise(F.col(own))
    return rows.withColumn(text_column, text).drop(own, spans)

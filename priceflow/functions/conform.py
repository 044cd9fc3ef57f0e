"""Column expressions that turn change-file text into typed values.

Every rule is a built-in expression, so conformance runs inside whole-stage
codegen and never throws: a value that does not follow its rule becomes null,
and :func:`problems` names the fields that were missing or malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from priceflow.schemas import CHANGE_COLUMNS, PRICE_TYPE

# 32 hex digits grouped 8-4-4-4-12, in any case.
ID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

# A plain decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# ISO-8601 date and time with seconds, optional fraction and a mandatory offset.
INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"

# Leading or trailing white space (spaces, tabs, line breaks).
_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def item_id(c: str | Column) -> Column:
    """Lowercased id when it has the 8-4-4-4-12 hex shape, else null."""
    c = _col(c)
    return F.when(c.rlike(ID_PATTERN), F.lower(c))


def decimal_of(c: str | Column, precision: int, scale: int, trim: bool = True) -> Column:
    """Exact decimal from text, rounded half away from zero; null when unreadable or too large."""
    c = _col(c)
    text = F.regexp_replace(c, _EDGE_SPACE, "") if trim else c
    kind = f"decimal({precision},{scale})"
    # An exponent of five digits or more decides the value alone; writing such a number out could take a task minutes.
    far = text.rlike(r"[eE][+-]?0*[1-9][0-9]{4}")
    vanishes = text.rlike(r"[eE]-") | ~text.rlike(r"^[^eE]*[1-9]")
    value = F.when(~far, text.try_cast(kind)).when(vanishes, F.lit(0).cast(kind))
    return F.when(text.rlike(DECIMAL_PATTERN), value)


def price_of(c: str | Column) -> Column:
    """Price text as ``decimal(10,2)``; null if unreadable or if it rounds to 10^8 or more."""
    return decimal_of(c, PRICE_TYPE.precision, PRICE_TYPE.scale)


def instant_of(c: str | Column) -> Column:
    """ISO-8601 text with an offset as an instant; null without an offset or when invalid."""
    c = _col(c)
    return F.when(c.rlike(INSTANT_PATTERN), c.try_cast("timestamp"))


TYPERS = {
    "id": item_id,
    "item": None,
    "price": price_of,
    "currency": None,
    "created_at": instant_of,
    "updated_at": instant_of,
    "system_timestamp": instant_of,
}


def typed_columns(prefix: str = "") -> list[Column]:
    """The seven typed item columns, computed from text columns named ``prefix + column``."""
    out = []
    for name in CHANGE_COLUMNS:
        typer = TYPERS[name]
        raw = F.col(prefix + name)
        out.append((typer(raw) if typer else raw).alias(name))
    return out


def problems(raw_prefix: str, typed_prefix: str = "") -> Column:
    """Sorted problem names: ``missing_<c>`` for a null field, ``bad_<c>`` for one failing its rule.

    Reads the text fields from ``raw_prefix + column`` and their typed values from
    ``typed_prefix + column``, so that each rule is evaluated once.
    """
    tags = []
    for name in CHANGE_COLUMNS:
        raw = F.col(raw_prefix + name)
        tag = F.when(raw.isNull(), F.lit(f"missing_{name}"))
        if TYPERS[name] is not None:
            tag = tag.when(F.col(typed_prefix + name).isNull(), F.lit(f"bad_{name}"))
        tags.append(tag)
    return F.array_sort(F.filter(F.array(*tags), lambda t: t.isNotNull()))

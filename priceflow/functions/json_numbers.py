"""Entries of a JSON object with numbers kept exactly as written.

Spark's JSON readers (``from_json``, variant) turn numbers in exponent form or
with many digits into doubles, which changes their value at 21 decimal
places. Rates must be taken as written, so this Arrow-batched helper parses a
document with Python's ``json`` module, keeping number text, and returns the
entries of one member object. All validation and typing stays in Spark.

Spark's variants also reject an object with a repeated key at any depth;
:func:`single_object` prepares documents in which only the outermost keys must differ.
"""

from __future__ import annotations

import sys
import json

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

ENTRY = StructType(
    [
        StructField("key", StringType(), False),
        StructField("kind", StringType(), False),
        StructField("text", StringType(), True),
    ]
)

MEMBER_ENTRIES = StructType(
    [
        StructField("ok", BooleanType(), False),
        StructField("entries", ArrayType(ENTRY, False), True),
    ]
)


class _Number(str):
    """Number text exactly as written."""


class _Constant(str):
    """A bare NaN, Infinity or -Infinity token."""


class _Object(list):
    """Object members as (key, value) pairs, repeats and order kept."""


def _kind(value) -> tuple[str, str | None]:
    if isinstance(value, _Number):
        return "number", str(value)
    if isinstance(value, _Constant):
        return ("nan" if value == "NaN" else "infinity"), str(value)
    if isinstance(value, str):
        return "string", value
    if value is None:
        return "null", None
    if isinstance(value, bool):
        return "boolean", None
    if isinstance(value, _Object):
        return "object", None
    return "array", None


def member_entries_of(text: str | None, member: str) -> tuple[bool, list | None]:
    """(ok, entries): ok when ``text`` is a JSON object whose last ``member`` is an object."""
    if text is None:
        return False, None
    try:
        doc = json.loads(
            text,
            parse_float=_Number,
            parse_int=_Number,
            parse_constant=_Constant,
            object_pairs_hook=_Object,
        )
    except (ValueError, RecursionError):
        return False, None
    if not isinstance(doc, _Object):
        return False, None
    found = None
    for k, v in doc:
        if k == member:
            found = v
    if not isinstance(found, _Object):
        return False, None
    entries = []
    for k, v in found:
        kind, raw = _kind(v)
        entries.append({"key": k, "kind": kind, "text": raw})
    try:
        "".join(part for entry in entries for part in (entry["key"], entry["text"] or "")).encode()
    except UnicodeEncodeError:  # half of a surrogate pair is no text
        return False, None
    return True, entries


def _refused(token: str):
    raise ValueError(f"{token} is not JSON")


def single_object_of(text: str | None) -> str | None:
    """``text`` when it is one JSON object without repeated outermost keys, else None.

    Of a key repeated further inside, the last value stays. Numbers are written as 0: callers only ask whether a value is text.
    """
    repeats = False

    def members(pairs: list) -> dict:
        nonlocal repeats
        found = dict(pairs)
        repeats = len(found) < len(pairs)  # the outermost object ends last, so its answer stands
        return found

    if text is None:
        return None
    try:
        doc = json.loads(
            text, parse_float=lambda _: 0, parse_int=lambda _: 0, parse_constant=_refused, object_pairs_hook=members
        )
    except (ValueError, RecursionError):
        return None
    return json.dumps(doc) if isinstance(doc, dict) and not repeats else None


def single_object(body: Column) -> Column:
    """:func:`single_object_of` each document of a column."""

    @pandas_udf(StringType())
    def parse(texts: pd.Series) -> pd.Series:
        return pd.Series([single_object_of(t) for t in texts], dtype=object)

    return parse(body)


def member_entries(body: Column, member: str) -> Column:
    """Struct ``(ok, entries)`` of the object ``member`` in a JSON document column."""

    @pandas_udf(MEMBER_ENTRIES)
    def parse(texts: pd.Series) -> pd.DataFrame:
        out = [member_entries_of(t, member) for t in texts]
        return pd.DataFrame({"ok": [o for o, _ in out], "entries": [e for _, e in out]})

    return parse(body)


# Executors need not have this package installed: its task code ships by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

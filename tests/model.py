"""A plain-Python, row-by-row model of the service's rules, used to check the Spark jobs.

It applies change files one at a time, exactly as the rules read, with no
attempt at efficiency.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation, localcontext

HEADER = "id,item,price,currency,created_at,updated_at,system_timestamp"
SEED = dt.datetime(1900, 1, 1, 0, 1, tzinfo=dt.timezone.utc)
FIELDS = ["id", "item", "price", "currency", "created_at", "updated_at", "system_timestamp"]

_ID = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
_DEC = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})")


def parse_id(s):
    return s.lower() if s is not None and _ID.fullmatch(s) else None


def parse_decimal(s, places, limit, strip=True):
    if s is None:
        return None
    t = s.strip(" \t\n\r\f\v") if strip else s
    if not _DEC.fullmatch(t):
        return None
    try:
        with localcontext() as ctx:
            ctx.prec = 400
            v = Decimal(t).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < limit else None


def parse_instant(s):
    if s is None or not _TS.fullmatch(s):
        return None
    text = s.replace("Z", "+00:00")
    head, _, frac_off = text.partition(".")
    if frac_off:
        digits = re.match(r"[0-9]+", frac_off).group(0)
        text = head + "." + (digits + "000000")[:6] + frac_off[len(digits):]
    try:
        return dt.datetime.fromisoformat(text).astimezone(dt.timezone.utc)
    except ValueError:
        return None


def typed(raw: dict) -> dict:
    out = {
        "file_name": raw["file_name"],
        "id": parse_id(raw["id"]),
        "item": raw["item"],
        "price": parse_decimal(raw["price"], 2, Decimal(10) ** 8),
        "currency": raw["currency"],
        "created_at": parse_instant(raw["created_at"]),
        "updated_at": parse_instant(raw["updated_at"]),
        "system_timestamp": parse_instant(raw["system_timestamp"]),
    }
    problems = []
    for f in FIELDS:
        if raw[f] is None:
            problems.append("missing_" + f)
        elif out[f] is None:
            problems.append("bad_" + f)
    out["problems"] = sorted(problems)
    out["raw"] = raw
    return out


def checkpoint_in_force(log: list[dict], pipeline: str = "item_prices_ingestion"):
    rows = [r for r in log if r["pipeline_name"] == pipeline]
    if not rows:
        return SEED
    return max(rows, key=lambda r: (r["updated_at"], r["id"]))["last_system_timestamp"]


def ingest(changes, manifest, stored, cp, order=None, advance_from="all", set_aside=False):
    """File-by-file ingest. Returns (table by id, per-file report list, late rows, admitted outcomes)."""
    table = {r["id"]: dict(r) for r in stored}
    by_file = {}
    for r in changes:
        by_file.setdefault(r["file_name"], []).append(typed(r))
    names = order if order is not None else sorted(m["file_name"] for m in manifest)
    headers = {m["file_name"]: m["header"] for m in manifest}
    report, late, outcomes = [], [], []
    stopped = False
    for seq, name in enumerate(names, start=1):
        if name not in headers:
            continue
        rows = by_file.get(name, [])
        entry = {"file_name": name, "file_seq": seq, "rows": len(rows)}
        if stopped:
            entry.update(outcome="not_run", checkpoint_before=None, checkpoint_after=None)
            report.append(entry)
            continue
        entry["checkpoint_before"] = cp
        header = headers[name]
        stamp_bad = any(p in ("bad_updated_at", "bad_system_timestamp") for r in rows for p in r["problems"])
        if (header is not None and header != HEADER) or stamp_bad:
            entry.update(outcome="failed", checkpoint_after=None)
            report.append(entry)
            stopped = not set_aside
            continue
        admitted = [r for r in rows if r["updated_at"] is not None and r["updated_at"] > cp]
        dropped = [r for r in rows if not (r["updated_at"] is not None and r["updated_at"] > cp)]
        if not admitted:
            entry.update(outcome="skipped", checkpoint_after=cp, late=len(dropped), admitted=0,
                         inserted=0, updated=0, kept=0)
            late.extend((r, cp) for r in dropped)
            report.append(entry)
            continue
        ids = [r["id"] for r in admitted if r["id"] is not None]
        if any(r["problems"] for r in admitted) or len(ids) != len(set(ids)):
            entry.update(outcome="failed", checkpoint_after=None)
            report.append(entry)
            stopped = not set_aside
            continue
        counts = {"inserted": 0, "updated": 0, "kept": 0}
        for r in admitted:
            row = {f: r[f] for f in FIELDS}
            if r["id"] not in table:
                table[r["id"]] = row
                outcome = "inserted"
            elif r["system_timestamp"] > table[r["id"]]["system_timestamp"]:
                table[r["id"]] = row
                outcome = "updated"
            else:
                outcome = "kept"
            counts[outcome] += 1
            outcomes.append((name, r["id"], outcome))
        source = admitted if advance_from == "admitted" else rows
        marks = [r["system_timestamp"] for r in source if r["system_timestamp"] is not None]
        cp = max([cp] + marks)
        late.extend((r, entry["checkpoint_before"]) for r in dropped)
        entry.update(outcome="applied", checkpoint_after=cp, late=len(dropped), admitted=len(admitted), **counts)
        report.append(entry)
    return table, report, late, outcomes


# ----------------------------------------------------------------------------- reference data


class _Num(str):
    pass


class _Const(str):
    pass


def _pairs(p):
    return ("obj", p)


def currency_batches(responses):
    """{refresh_id: {code: (name, symbol)}} for valid answers, plus reject tuples."""
    batches, rejects = {}, []
    for r in sorted(responses, key=lambda r: r["refresh_id"]):
        if r["status"] != 200:
            rejects.append((r["refresh_id"], None, "status"))
            continue
        try:
            doc = json.loads(r["body"], object_pairs_hook=_pairs, parse_constant=lambda t: 1 / 0)
        except Exception:
            doc = None
        if not (isinstance(doc, tuple) and doc[0] == "obj") or len({k for k, _ in doc[1]}) != len(doc[1]):
            rejects.append((r["refresh_id"], None, "body"))
            continue
        batch = {}
        for code, v in doc[1]:
            reason = None
            if not (isinstance(v, tuple) and v[0] == "obj"):
                reason = "not_object"
            else:
                d = dict(v[1])
                if "name" not in d:
                    reason = "name_missing"
                elif not isinstance(d["name"], str):
                    reason = "name_not_text"
                elif d["name"] == "":
                    reason = "name_empty"
                elif "symbol" not in d:
                    reason = "symbol_missing"
                elif not (d["symbol"] is None or isinstance(d["symbol"], str)):
                    reason = "symbol_not_text"
            if reason:
                rejects.append((r["refresh_id"], code, reason))
            else:
                batch[code] = (d["name"], d["symbol"])
        batches[r["refresh_id"]] = batch
    return batches, rejects


def rate_entries(body):
    """(usable, [(target, kind, text)]) with number text kept as written."""
    try:
        doc = json.loads(body, object_pairs_hook=_pairs, parse_float=_Num, parse_int=_Num, parse_constant=_Const)
    except Exception:
        return False, []
    if not (isinstance(doc, tuple) and doc[0] == "obj"):
        return False, []
    rates = dict(doc[1]).get("rates")
    if not (isinstance(rates, tuple) and rates[0] == "obj"):
        return False, []
    out = []
    for k, v in rates[1]:
        if isinstance(v, _Num):
            out.append((k, "number", str(v)))
        elif isinstance(v, _Const):
            out.append((k, "nan" if v == "NaN" else "infinity", str(v)))
        elif isinstance(v, str):
            out.append((k, "string", v))
        else:
            out.append((k, "other", None))
    return True, out


def rate_value(kind, text):
    """(rate, reason) for one entry."""
    if kind == "infinity":
        return None, ("not_positive" if text.startswith("-") else "too_large")
    if kind not in ("number", "string") or text is None or not _DEC.fullmatch(text):
        return None, "not_number"
    exact = Decimal(text)
    if exact <= 0:
        return None, "not_positive"
    try:
        with localcontext() as ctx:
            ctx.prec = 400
            rounded = exact.quantize(Decimal(1).scaleb(-21), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None, "too_large"
    if rounded >= Decimal(10) ** 6:
        return None, "too_large"
    if rounded == 0:
        return None, "rounds_to_zero"
    return rounded, None


def refresh(currency_responses, rate_responses):
    """Apply every refresh in order; returns (currencies, rates, valid rate rows, rejects, outcome per refresh)."""
    batches, _ = currency_batches(currency_responses)
    currencies, rates, valid_rows, rejects, outcomes = {}, {}, [], [], {}
    for rid in sorted(batches):
        batch = batches[rid]
        for code, (name, symbol) in batch.items():
            currencies[code] = (name, symbol)
        rows = []
        for r in rate_responses:
            if r["refresh_id"] != rid or r["base_currency"] not in batch or r["status"] != 200:
                continue
            usable, entries = rate_entries(r["body"])
            if not usable:
                continue
            for target, kind, text in entries:
                value, reason = rate_value(kind, text)
                if reason:
                    rejects.append((rid, r["base_currency"], target, reason))
                else:
                    rows.append((r["base_currency"], target, value))
        valid_rows.extend((rid, *row) for row in rows)
        pairs = [(b, t) for b, t, _ in rows]
        if len(pairs) != len(set(pairs)):
            outcomes[rid] = "duplicate"
        elif any(b not in currencies or t not in currencies for b, t in pairs):
            outcomes[rid] = "orphan"
        else:
            outcomes[rid] = "applied"
            for b, t, v in rows:
                rates[(b, t)] = v
    return currencies, rates, valid_rows, rejects, outcomes

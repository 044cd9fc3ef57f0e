"""Reference SQL (DuckDB dialect) for the queries whose result plain SQL can state.

Each constant reads the landed tables registered as views under their own
names (``price_changes``, ``change_files``, ``current_prices``,
``checkpoint_log``, ``currency_responses``). The ingest is evaluated file by
file with a recursive CTE, independently of the one-pass plan the Spark jobs
use. Rate queries have no entry: the DuckDB JSON reader rounds long decimals,
so it cannot state exact rates.
"""

from __future__ import annotations

# Instants are returned as UTC timestamps without a zone, as Spark shows them in a UTC session.
_STORED = """(SELECT id, item, price, currency, timezone('UTC', created_at) AS created_at,
  timezone('UTC', updated_at) AS updated_at, timezone('UTC', system_timestamp) AS system_timestamp
  FROM current_prices)"""

_LOG = """(SELECT id, pipeline_name, timezone('UTC', last_system_timestamp) AS last_system_timestamp,
  timezone('UTC', updated_at) AS updated_at FROM checkpoint_log)"""

# Typed change rows, as conformed by the jobs.
_TYPED = r"""
typed AS (
  SELECT file_name,
    id AS r_id, item AS r_item, price AS r_price, currency AS r_currency,
    created_at AS r_created_at, updated_at AS r_updated_at, system_timestamp AS r_system_timestamp,
    CASE WHEN regexp_matches(id, '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$')
         THEN lower(id) END AS id,
    item,
    CASE WHEN regexp_matches(regexp_replace(price, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'),
                             '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN try_cast(regexp_replace(price, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(10,2)) END AS price,
    currency,
    CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$')
         THEN timezone('UTC', try_cast(created_at AS TIMESTAMPTZ)) END AS created_at,
    CASE WHEN regexp_matches(updated_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$')
         THEN timezone('UTC', try_cast(updated_at AS TIMESTAMPTZ)) END AS updated_at,
    CASE WHEN regexp_matches(system_timestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$')
         THEN timezone('UTC', try_cast(system_timestamp AS TIMESTAMPTZ)) END AS system_timestamp
  FROM price_changes
),
typed_p AS (
  SELECT *,
    list_sort(list_filter([
      CASE WHEN r_id IS NULL THEN 'missing_id' WHEN id IS NULL THEN 'bad_id' END,
      CASE WHEN r_item IS NULL THEN 'missing_item' END,
      CASE WHEN r_price IS NULL THEN 'missing_price' WHEN price IS NULL THEN 'bad_price' END,
      CASE WHEN r_currency IS NULL THEN 'missing_currency' END,
      CASE WHEN r_created_at IS NULL THEN 'missing_created_at' WHEN created_at IS NULL THEN 'bad_created_at' END,
      CASE WHEN r_updated_at IS NULL THEN 'missing_updated_at' WHEN updated_at IS NULL THEN 'bad_updated_at' END,
      CASE WHEN r_system_timestamp IS NULL THEN 'missing_system_timestamp'
           WHEN system_timestamp IS NULL THEN 'bad_system_timestamp' END
    ], lambda x: x IS NOT NULL)) AS problems
  FROM typed
)"""

TYPED_CHANGES_SQL = f"""
WITH {_TYPED}
SELECT file_name, id, item, price, currency, created_at, updated_at, system_timestamp, problems
FROM typed_p
"""

CHANGE_QUALITY_BY_FILE_SQL = f"""
WITH {_TYPED},
tags AS (
  SELECT file_name, unnest(CASE WHEN len(problems) = 0 THEN ['none'] ELSE problems END) AS problem FROM typed_p
),
counted AS (SELECT file_name, problem, count(*) AS rows FROM tags GROUP BY ALL)
SELECT * FROM counted
UNION ALL
SELECT DISTINCT file_name, 'none', 0 FROM price_changes
WHERE file_name NOT IN (SELECT file_name FROM counted WHERE problem = 'none')
"""

FILE_HIGH_WATER_SQL = f"""
WITH {_TYPED}
SELECT file_name, count(*) AS rows, max(system_timestamp) AS max_system_timestamp, max(updated_at) AS max_updated_at
FROM typed_p GROUP BY file_name
"""

DUPLICATE_IDS_IN_FILE_SQL = f"""
WITH {_TYPED}
SELECT file_name, id, count(*) AS rows,
  count(DISTINCT struct_pack(a := r_id, b := r_item, c := r_price, d := r_currency,
                             e := r_created_at, f := r_updated_at, g := r_system_timestamp)) AS versions
FROM typed_p WHERE id IS NOT NULL
GROUP BY file_name, id HAVING count(*) > 1
"""

CHANGE_FILE_MANIFEST_SQL = """
SELECT m.file_name,
  CAST(row_number() OVER (ORDER BY m.file_name) AS INTEGER) AS file_seq,
  CAST(row_number() OVER (ORDER BY m.landed_at, m.file_name) AS INTEGER) AS arrival_seq,
  CASE WHEN m.header IS NOT NULL THEN m.header = 'id,item,price,currency,created_at,updated_at,system_timestamp' END AS header_ok,
  (SELECT count(*) FROM price_changes p WHERE p.file_name = m.file_name) AS rows
FROM change_files m
"""

LATEST_CHECKPOINT_SQL = f"""
SELECT pipeline_name, id, last_system_timestamp, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY pipeline_name ORDER BY updated_at DESC, id DESC) AS rn
  FROM {_LOG}
) WHERE rn = 1
"""

UPSERT_NEWER_PRICES_SQL = f"""
WITH {_TYPED},
ranks AS (SELECT file_name, row_number() OVER (ORDER BY file_name) AS src FROM (SELECT DISTINCT file_name FROM typed_p)),
versions AS (
  SELECT id, item, price, currency, created_at, updated_at, system_timestamp, 0 AS src FROM {_STORED}
  UNION ALL
  SELECT t.id, t.item, t.price, t.currency, t.created_at, t.updated_at, t.system_timestamp, r.src
  FROM typed_p t JOIN ranks r USING (file_name) WHERE len(t.problems) = 0
)
SELECT id, item, price, currency, created_at, updated_at, system_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY system_timestamp DESC, src, updated_at DESC,
                               price, item, currency, created_at) AS rn
  FROM versions
) WHERE rn = 1
"""


def _plan(order_sql: str, advance_admitted: bool = False) -> str:
    """CTEs for the file-by-file ingest: ``plan`` (per file) and ``admitted`` (rows it merges)."""
    advance = (
        "greatest(f.cp_after, (SELECT max(t.system_timestamp) FROM typed_p t "
        "WHERE t.file_name = s.file_name AND t.updated_at > f.cp_after))"
        if advance_admitted
        else "greatest(f.cp_after, s.max_s)"
    )
    return f"""
{_TYPED},
files AS (
  SELECT m.file_name, CAST(row_number() OVER (ORDER BY {order_sql}) AS INTEGER) AS file_seq,
         coalesce(m.header <> 'id,item,price,currency,created_at,updated_at,system_timestamp', false) AS header_bad
  FROM change_files m
),
stats AS (
  SELECT file_name, count(*) AS n,
    count(*) FILTER (WHERE list_contains(problems, 'bad_updated_at') OR list_contains(problems, 'bad_system_timestamp')) AS stamp_rows,
    max(updated_at) AS max_u, max(system_timestamp) AS max_s,
    max(updated_at) FILTER (WHERE len(problems) > 0) AS problem_at
  FROM typed_p GROUP BY file_name
),
dups AS (
  SELECT file_name, max(updated_at) AS duplicate_at FROM (
    SELECT file_name, updated_at, row_number() OVER (PARTITION BY file_name, id ORDER BY updated_at DESC) AS rn
    FROM typed_p WHERE id IS NOT NULL AND updated_at IS NOT NULL
  ) WHERE rn = 2 GROUP BY file_name
),
summary AS (
  SELECT f.file_name, f.file_seq, f.header_bad, coalesce(s.stamp_rows, 0) > 0 AS stamp_bad,
         s.max_u, s.max_s, greatest(s.problem_at, d.duplicate_at) AS fail_at
  FROM files f LEFT JOIN stats s USING (file_name) LEFT JOIN dups d USING (file_name)
),
cp0 AS (
  SELECT coalesce(
    (SELECT last_system_timestamp FROM {_LOG} WHERE pipeline_name = 'item_prices_ingestion'
     ORDER BY updated_at DESC, id DESC LIMIT 1),
    TIMESTAMP '1900-01-01 00:01:00') AS cp
),
fold(file_seq, file_name, outcome, cp_before, cp_after, stopped) AS (
  SELECT 0, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS TIMESTAMP), cp, false FROM cp0
  UNION ALL
  SELECT s.file_seq, s.file_name, o.outcome, f.cp_after,
    CASE o.outcome WHEN 'applied' THEN {advance} WHEN 'skipped' THEN f.cp_after END,
    o.outcome = 'failed'
  FROM fold f
  JOIN summary s ON s.file_seq = f.file_seq + 1
  CROSS JOIN LATERAL (SELECT CASE
      WHEN s.header_bad OR s.stamp_bad THEN 'failed'
      WHEN s.max_u IS NULL OR s.max_u <= f.cp_after THEN 'skipped'
      WHEN s.fail_at IS NOT NULL AND s.fail_at > f.cp_after THEN 'failed'
      ELSE 'applied' END AS outcome) o
  WHERE NOT f.stopped
),
plan AS (
  SELECT s.file_name, s.file_seq, coalesce(f.outcome, 'not_run') AS outcome, f.cp_before, f.cp_after
  FROM summary s LEFT JOIN fold f ON f.file_seq = s.file_seq AND f.file_seq > 0
),
admitted AS (
  SELECT t.*, p.file_seq FROM typed_p t JOIN plan p USING (file_name)
  WHERE p.outcome = 'applied' AND t.updated_at > p.cp_before
),
versions AS (
  SELECT id, item, price, currency, created_at, updated_at, system_timestamp,
         CAST(NULL AS VARCHAR) AS file_name, 0 AS seq FROM {{stored}}
  UNION ALL
  SELECT id, item, price, currency, created_at, updated_at, system_timestamp, file_name, file_seq FROM admitted
),
judged AS (
  SELECT *,
    CASE WHEN seq = 0 THEN 'stored'
         WHEN count(*) OVER w = 0 THEN 'inserted'
         WHEN system_timestamp > max(system_timestamp) OVER w THEN 'updated'
         ELSE 'kept' END AS outcome
  FROM versions
  WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
final AS (
  SELECT id, item, price, currency, created_at, updated_at, system_timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY system_timestamp DESC, seq) AS rn FROM versions
  ) WHERE rn = 1
)"""


_NAME_ORDER = "m.file_name"
_ARRIVAL_ORDER = "m.landed_at, m.file_name"


def _ingest(order_sql: str = _NAME_ORDER, admitted: bool = False, stored: str = _STORED) -> str:
    return "WITH RECURSIVE " + _plan(order_sql, admitted).replace("{stored}", stored)


_ITEM_COLS = "id, item, price, currency, created_at, updated_at, system_timestamp"

INGEST_PRICE_CHANGES_SQL = _ingest() + f"\nSELECT {_ITEM_COLS} FROM final\n"

INGEST_ADVANCE_ADMITTED_SQL = _ingest(admitted=True) + f"\nSELECT {_ITEM_COLS} FROM final\n"

INGEST_RESUME_SQL = INGEST_PRICE_CHANGES_SQL

INGEST_STREAM_SQL = _ingest(_ARRIVAL_ORDER) + f"\nSELECT {_ITEM_COLS} FROM final\n"

INGEST_EXPLICIT_FILES_SQL = INGEST_STREAM_SQL

_EMPTY_ITEMS = f"(SELECT * FROM {_STORED} WHERE false)"

INGEST_FROM_SCRATCH_SQL = (
    _ingest(stored=_EMPTY_ITEMS).replace(
        f"(SELECT last_system_timestamp FROM {_LOG} WHERE pipeline_name = 'item_prices_ingestion'\n"
        "     ORDER BY updated_at DESC, id DESC LIMIT 1)",
        "CAST(NULL AS TIMESTAMP)",
    )
    + f"\nSELECT {_ITEM_COLS} FROM final\n"
)

INGEST_FILE_REPORT_SQL = _ingest() + """
, counts AS (
  SELECT t.file_name, count(*) AS rows,
    count(*) FILTER (WHERE t.updated_at IS NULL OR t.updated_at <= p.cp_before) AS late
  FROM typed_p t JOIN plan p USING (file_name) GROUP BY t.file_name
),
moves AS (
  SELECT file_name,
    count(*) FILTER (WHERE outcome = 'inserted') AS inserted,
    count(*) FILTER (WHERE outcome = 'updated') AS updated,
    count(*) FILTER (WHERE outcome = 'kept') AS kept
  FROM judged WHERE seq > 0 GROUP BY file_name
)
SELECT p.file_name, p.file_seq, p.outcome, coalesce(c.rows, 0) AS rows,
  CASE WHEN p.outcome IN ('applied', 'skipped') THEN coalesce(c.late, 0) END AS late,
  CASE WHEN p.outcome IN ('applied', 'skipped') THEN coalesce(c.rows, 0) - coalesce(c.late, 0) END AS admitted,
  CASE p.outcome WHEN 'applied' THEN coalesce(m.inserted, 0) WHEN 'skipped' THEN 0 END AS inserted,
  CASE p.outcome WHEN 'applied' THEN coalesce(m.updated, 0) WHEN 'skipped' THEN 0 END AS updated,
  CASE p.outcome WHEN 'applied' THEN coalesce(m.kept, 0) WHEN 'skipped' THEN 0 END AS kept,
  p.cp_before AS checkpoint_before,
  CASE WHEN p.outcome IN ('applied', 'skipped') THEN p.cp_after END AS checkpoint_after
FROM plan p LEFT JOIN counts c USING (file_name) LEFT JOIN moves m USING (file_name)
"""

ADMITTED_CHANGES_SQL = _ingest() + f"""
SELECT file_name, {_ITEM_COLS}, outcome FROM judged WHERE seq > 0
"""

LATE_CHANGES_SQL = _ingest() + """
SELECT t.file_name, t.r_id AS id, t.r_item AS item, t.r_price AS price, t.r_currency AS currency,
  t.r_created_at AS created_at, t.r_updated_at AS updated_at, t.r_system_timestamp AS system_timestamp,
  p.cp_before AS checkpoint
FROM typed_p t JOIN plan p USING (file_name)
WHERE p.outcome IN ('applied', 'skipped') AND (t.updated_at IS NULL OR t.updated_at <= p.cp_before)
"""

SKIPPED_FILES_SQL = _ingest() + """
SELECT p.file_name, p.cp_before AS checkpoint,
  (SELECT count(*) FROM price_changes c WHERE c.file_name = p.file_name) AS rows
FROM plan p WHERE p.outcome = 'skipped'
"""

FIRST_FAILING_FILE_SQL = _ingest() + """
, failing AS (SELECT p.file_name, p.cp_before, f.header_bad FROM plan p JOIN files f USING (file_name) WHERE p.outcome = 'failed'),
rows_of AS (
  SELECT t.*, g.cp_before, g.header_bad, t.updated_at > g.cp_before AS adm FROM typed_p t JOIN failing g USING (file_name)
),
reasons AS (
  SELECT g.file_name, 'header' AS reason, (SELECT count(*) FROM rows_of) AS rows FROM failing g WHERE g.header_bad
  UNION ALL
  SELECT g.file_name, 'timestamp', (SELECT count(*) FROM rows_of r
      WHERE list_contains(r.problems, 'bad_updated_at') OR list_contains(r.problems, 'bad_system_timestamp'))
  FROM failing g WHERE NOT g.header_bad
  UNION ALL
  SELECT g.file_name, 'missing', (SELECT count(*) FROM rows_of r WHERE r.adm AND
      len(list_filter(r.problems, lambda x: starts_with(x, 'missing_'))) > 0) FROM failing g
  UNION ALL
  SELECT g.file_name, 'invalid', (SELECT count(*) FROM rows_of r WHERE r.adm AND
      (list_contains(r.problems, 'bad_id') OR list_contains(r.problems, 'bad_price') OR list_contains(r.problems, 'bad_created_at')))
  FROM failing g
  UNION ALL
  SELECT g.file_name, 'duplicate', (SELECT coalesce(sum(n), 0) FROM (
      SELECT count(*) AS n FROM rows_of r WHERE r.adm AND r.id IS NOT NULL GROUP BY r.id HAVING count(*) > 1))
  FROM failing g
),
stamp_bad AS (SELECT count(*) > 0 AS yes FROM rows_of r
  WHERE list_contains(r.problems, 'bad_updated_at') OR list_contains(r.problems, 'bad_system_timestamp'))
SELECT reasons.file_name, reason, rows FROM reasons, failing g2, stamp_bad
WHERE rows > 0 AND (
  (g2.header_bad AND reason = 'header')
  OR (NOT g2.header_bad AND stamp_bad.yes AND reason = 'timestamp')
  OR (NOT g2.header_bad AND NOT stamp_bad.yes AND reason IN ('missing', 'invalid', 'duplicate')))
"""

UPDATES_LOST_TO_LATE_ROWS_SQL = (
    "WITH default_run AS (" + INGEST_PRICE_CHANGES_SQL + "), admitted_run AS ("
    + INGEST_ADVANCE_ADMITTED_SQL + ")\n"
    """SELECT coalesce(d.id, a.id) AS id, d.price AS price_default, d.system_timestamp AS system_timestamp_default,
  a.price AS price_admitted, a.system_timestamp AS system_timestamp_admitted
FROM default_run d FULL OUTER JOIN admitted_run a ON d.id = a.id
WHERE d.id IS NULL OR a.id IS NULL
   OR d.item IS DISTINCT FROM a.item OR d.price IS DISTINCT FROM a.price OR d.currency IS DISTINCT FROM a.currency
   OR d.created_at IS DISTINCT FROM a.created_at OR d.updated_at IS DISTINCT FROM a.updated_at
   OR d.system_timestamp IS DISTINCT FROM a.system_timestamp
"""
)

PRICE_HISTORY_SQL = _ingest() + """
SELECT id, file_name, price, currency, system_timestamp, outcome, previous_price, previous_currency FROM (
  SELECT id, file_name, price, currency, system_timestamp, outcome,
    lag(price) OVER (PARTITION BY id ORDER BY seq) AS previous_price,
    lag(currency) OVER (PARTITION BY id ORDER BY seq) AS previous_currency
  FROM (
    SELECT * FROM judged WHERE outcome IN ('inserted', 'updated')
    UNION ALL
    SELECT * FROM judged WHERE seq = 0 AND id IN (SELECT id FROM judged WHERE seq > 0)
  )
) WHERE outcome <> 'stored'
"""

# Currency answers: one row per top-level entry with its first failing rule.
_CURRENCY_ENTRIES = """
docs AS (
  SELECT refresh_id, status, body,
    CASE WHEN status = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
         THEN len(json_keys(body)) = len(list_distinct(json_keys(body))) ELSE false END AS ok
  FROM currency_responses
),
entries AS (
  SELECT refresh_id, k AS code, json_extract(body, '$."' || replace(k, '"', '\\"') || '"') AS v
  FROM (SELECT refresh_id, body, unnest(json_keys(body)) AS k FROM docs WHERE ok)
),
checked AS (
  SELECT refresh_id, code,
    json_extract_string(v, '$.name') AS name,
    CASE WHEN json_type(v, '$.symbol') = 'VARCHAR' THEN json_extract_string(v, '$.symbol') END AS symbol,
    CASE WHEN json_type(v) <> 'OBJECT' THEN 'not_object'
         WHEN json_type(v, '$.name') IS NULL THEN 'name_missing'
         WHEN json_type(v, '$.name') <> 'VARCHAR' THEN 'name_not_text'
         WHEN json_extract_string(v, '$.name') = '' THEN 'name_empty'
         WHEN json_type(v, '$.symbol') IS NULL THEN 'symbol_missing'
         WHEN json_type(v, '$.symbol') NOT IN ('VARCHAR', 'NULL') THEN 'symbol_not_text'
    END AS reason
  FROM entries
)"""

VALID_CURRENCIES_SQL = f"""
WITH {_CURRENCY_ENTRIES}
SELECT refresh_id, code, name, symbol FROM checked WHERE reason IS NULL
"""

CURRENCY_REJECTS_SQL = f"""
WITH {_CURRENCY_ENTRIES}
SELECT refresh_id, CAST(NULL AS VARCHAR) AS code, CASE WHEN status <> 200 THEN 'status' ELSE 'body' END AS reason
FROM docs WHERE NOT ok
UNION ALL
SELECT refresh_id, code, reason FROM checked WHERE reason IS NOT NULL
"""

CURRENCY_REFRESH_SQL = f"""
WITH {_CURRENCY_ENTRIES}
SELECT code, name, symbol FROM (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY refresh_id DESC) AS rn FROM checked WHERE reason IS NULL
) WHERE rn = 1
"""

CURRENCY_SNAPSHOT_CSV_SQL = CURRENCY_REFRESH_SQL

CURRENCY_CHANGES_SQL = f"""
WITH {_CURRENCY_ENTRIES},
ordered AS (
  SELECT refresh_id, code, name, symbol,
    lag(name) OVER w AS previous_name, lag(symbol) OVER w AS previous_symbol, lag(refresh_id) OVER w AS previous_refresh
  FROM checked WHERE reason IS NULL
  WINDOW w AS (PARTITION BY code ORDER BY refresh_id)
)
SELECT refresh_id, code, previous_name, name, previous_symbol, symbol FROM ordered
WHERE previous_refresh IS NULL OR name IS DISTINCT FROM previous_name OR symbol IS DISTINCT FROM previous_symbol
"""

# Reading the landing folder back gives the landed rows unchanged.
CHANGE_FILE_SCAN_SQL = """
SELECT file_name, id, item, price, currency, created_at, updated_at, system_timestamp FROM price_changes
"""

# Query name -> reference SQL.
REFERENCE_SQL = {
    "typed_changes": TYPED_CHANGES_SQL,
    "change_quality_by_file": CHANGE_QUALITY_BY_FILE_SQL,
    "file_high_water": FILE_HIGH_WATER_SQL,
    "duplicate_ids_in_file": DUPLICATE_IDS_IN_FILE_SQL,
    "change_file_manifest": CHANGE_FILE_MANIFEST_SQL,
    "latest_checkpoint": LATEST_CHECKPOINT_SQL,
    "upsert_newer_prices": UPSERT_NEWER_PRICES_SQL,
    "ingest_file_report": INGEST_FILE_REPORT_SQL,
    "admitted_changes": ADMITTED_CHANGES_SQL,
    "late_changes": LATE_CHANGES_SQL,
    "skipped_files": SKIPPED_FILES_SQL,
    "first_failing_file": FIRST_FAILING_FILE_SQL,
    "updates_lost_to_late_rows": UPDATES_LOST_TO_LATE_ROWS_SQL,
    "valid_currencies": VALID_CURRENCIES_SQL,
    "currency_rejects": CURRENCY_REJECTS_SQL,
    "change_file_scan": CHANGE_FILE_SCAN_SQL,
    "price_history": PRICE_HISTORY_SQL,
    "currency_changes": CURRENCY_CHANGES_SQL,
}

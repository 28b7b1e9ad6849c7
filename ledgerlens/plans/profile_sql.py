"""Reference SQL (DuckDB dialect) for the per-upload profiles, used by the tests.

The raw ledger is unpivoted into one text cell per (upload, column); each
profile is a plain aggregation over those cells.
"""

from __future__ import annotations

from ledgerlens.plans.ledger_sql import _date_ts, _strip

# Profiled ledger columns: (name, storage kind), in stored order.
LEDGER_PROFILE_COLUMNS = [
    ("line_no", "numeric"),
    ("txn_id", "string"),
    ("account", "string"),
    ("customer_id", "numeric"),
    ("transaction_date", "string"),
    ("amount", "string"),
    ("transaction_type", "string"),
    ("region", "string"),
    ("transaction_count", "numeric"),
    ("memo", "string"),
    ("loaded_at", "timestamp"),
]

_NUM = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _text(col: str, kind: str) -> str:
    if kind == "timestamp":
        return f"CASE WHEN {col} IS NULL THEN NULL ELSE rtrim(rtrim(strftime({col}, '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') END"
    return f"CAST({col} AS VARCHAR)"


CELLS_SQL = " UNION ALL ".join(
    f"SELECT file_id, '{c}' AS column_name, {_text(c, k)} AS value, '{k}' AS kind, {i + 1} AS position, line_no, loaded_at FROM ledger_entries"
    for i, (c, k) in enumerate(LEDGER_PROFILE_COLUMNS)
)

STATS_SQL = f"""
WITH cells AS ({CELLS_SQL})
SELECT file_id, column_name, any_value(kind) AS kind, any_value(position) AS position,
       count(*) AS total_rows, count(DISTINCT value) AS distinct_count, count(*) - count(value) AS null_count,
       coalesce(bool_and(regexp_matches({_strip('value')}, '{_NUM}')) FILTER (WHERE value IS NOT NULL), false) AS all_number,
       coalesce(bool_and({_date_ts('value')} IS NOT NULL) FILTER (WHERE value IS NOT NULL), false) AS all_date,
       coalesce(bool_or(regexp_matches(value, '\\$[\\d,]+\\.?\\d*') OR regexp_matches(value, '[\\d,]+\\.?\\d*\\s*[A-Z]{{3}}')
                        OR regexp_matches(value, '[A-Z]{{3}}\\s*[\\d,]+\\.?\\d*')), false) AS any_currency
FROM cells GROUP BY file_id, column_name
"""

PROFILE_COLUMNS_SQL = f"""
WITH s AS ({STATS_SQL})
SELECT file_id, column_name, total_rows::BIGINT AS total_rows, 11 AS total_columns, distinct_count::BIGINT AS distinct_count,
       null_count::BIGINT AS null_count, round(100.0 * null_count / total_rows, 2) AS null_percentage
FROM s
"""

INFERRED_TYPE = """CASE WHEN total_rows = null_count THEN 'unknown'
     WHEN kind = 'boolean' THEN 'boolean'
     WHEN kind = 'numeric' OR (kind = 'string' AND all_number) THEN 'numeric'
     WHEN kind = 'timestamp' OR (kind = 'string' AND all_date) THEN 'datetime'
     WHEN distinct_count <= 50 THEN 'categorical' ELSE 'string' END"""

INFER_TYPES_SQL = f"""
WITH s AS ({STATS_SQL})
SELECT file_id, column_name, {INFERRED_TYPE} AS inferred_type FROM s
"""

DETECT_DATE_COLUMNS_SQL = f"""
WITH s AS ({STATS_SQL})
SELECT file_id, column_name FROM s
WHERE total_rows > null_count AND (kind = 'timestamp' OR (kind = 'string' AND all_date))
"""

DETECT_NUMERIC_COLUMNS_SQL = f"""
WITH s AS ({STATS_SQL})
SELECT file_id, column_name, kind = 'string' AS is_text FROM s
WHERE total_rows > null_count AND (kind = 'numeric' OR (kind = 'string' AND all_number))
"""

DETECT_CURRENCY_COLUMNS_SQL = f"""
WITH s AS ({STATS_SQL})
SELECT file_id, column_name,
       CASE WHEN regexp_matches(lower(column_name), 'amount|price|cost|revenue|income|expense') THEN 'name' ELSE 'value' END AS reason
FROM s
WHERE regexp_matches(lower(column_name), 'amount|price|cost|revenue|income|expense') OR any_currency
"""

SPARSE_COLUMNS_SQL = f"""
WITH s AS ({STATS_SQL})
SELECT file_id, column_name, round(100.0 * null_count / total_rows, 2) AS null_percentage FROM s
WHERE 100.0 * null_count / total_rows > 50
"""

NUMERIC_TEXT_COLUMNS_SQL = f"""
WITH s AS ({STATS_SQL})
SELECT file_id, column_name, 'Object column contains numeric data' AS issue FROM s
WHERE kind = 'string' AND total_rows > null_count AND all_number
"""

DUPLICATE_ROWS_SQL = """
SELECT file_id, (count(*) - count(DISTINCT (file_id, line_no, txn_id, account, customer_id, transaction_date, amount,
                 transaction_type, region, transaction_count, memo, loaded_at)))::BIGINT AS duplicate_rows
FROM ledger_entries GROUP BY file_id
"""

SAMPLE_VALUES_SQL = f"""
WITH cells AS ({CELLS_SQL})
SELECT file_id, column_name, position::INTEGER AS position, value FROM (
  SELECT file_id, column_name, value,
         row_number() OVER (PARTITION BY file_id, column_name ORDER BY line_no, loaded_at) AS position
  FROM cells WHERE value IS NOT NULL
) WHERE position <= 5
"""

SUGGEST_NORMALIZATIONS_SQL = f"""
WITH s AS ({STATS_SQL}),
t AS (SELECT *, {INFERRED_TYPE} AS t FROM s)
SELECT file_id, column_name, 'convert_to_snake_case' AS suggestion, NULL::VARCHAR AS priority FROM t
WHERE regexp_matches(column_name, '[A-Z]') AND column_name <> upper(column_name)
UNION ALL
SELECT file_id, column_name, 'date_format', 'high' FROM t WHERE t = 'datetime'
UNION ALL
SELECT file_id, column_name, 'currency_cleanup', 'medium' FROM t
WHERE t = 'numeric' OR regexp_matches(lower(column_name), 'amount|price|cost|revenue|income|expense') OR any_currency
"""

_ROLE = """CASE WHEN regexp_matches(lower(column_name), 'date') THEN 'date'
     WHEN regexp_matches(lower(column_name), 'amount|txn_amt|transaction_value|value|sum') THEN 'amount'
     WHEN regexp_matches(lower(column_name), 'type|cr_dr_flag|direction') THEN 'type'
     WHEN regexp_matches(lower(column_name), 'account|user_id|customer_id') THEN 'account' END"""

_FIRSTS = f"""
WITH s AS ({STATS_SQL}),
t AS (SELECT *, {INFERRED_TYPE} AS t, {_ROLE} AS role FROM s),
f AS (
  SELECT file_id,
         arg_min(column_name, position) FILTER (WHERE t = 'categorical') AS cat,
         arg_min(column_name, position) FILTER (WHERE t = 'numeric') AS num,
         arg_min(column_name, position) FILTER (WHERE t = 'datetime') AS dt,
         count(*) FILTER (WHERE t = 'numeric') AS n_num,
         bool_or(role IS NOT NULL) AS any_role
  FROM t GROUP BY file_id
)"""

SUGGEST_AGGREGATIONS_SQL = f"""
{_FIRSTS}
SELECT file_id, 'group_by' AS suggestion, cat AS group_column, num AS value_column FROM f WHERE cat IS NOT NULL AND num IS NOT NULL
UNION ALL SELECT file_id, 'time_series', dt, num FROM f WHERE dt IS NOT NULL AND num IS NOT NULL
UNION ALL SELECT file_id, 'summary_stats', NULL, NULL FROM f WHERE n_num >= 2
UNION ALL SELECT file_id, 'transaction_summary', NULL, NULL FROM f WHERE any_role
"""

SUGGEST_CHARTS_SQL = f"""
{_FIRSTS}
SELECT file_id, 'line' AS chart, dt AS x_column, num AS y_column FROM f WHERE dt IS NOT NULL AND num IS NOT NULL
UNION ALL SELECT file_id, 'bar', cat, num FROM f WHERE cat IS NOT NULL AND num IS NOT NULL
"""

DETECT_ROLES_SQL = f"""
SELECT column_name, {_ROLE} AS role
FROM (SELECT unnest(['file_id', 'line_no', 'txn_id', 'account', 'customer_id', 'transaction_date', 'amount',
                     'transaction_type', 'region', 'transaction_count', 'memo', 'loaded_at']) AS column_name)
"""

QUALITY_REPORT_SQL = f"""
WITH s AS ({STATS_SQL}),
num AS (
  SELECT file_id, 'line_no' AS column_name, CAST(line_no AS DOUBLE) AS x FROM ledger_entries
  UNION ALL SELECT file_id, 'customer_id', CAST(customer_id AS DOUBLE) FROM ledger_entries
  UNION ALL SELECT file_id, 'transaction_count', CAST(transaction_count AS DOUBLE) FROM ledger_entries
),
q AS (SELECT file_id, column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM num GROUP BY 1, 2),
o AS (
  SELECT num.file_id, num.column_name, count(*) AS n FROM num JOIN q USING (file_id, column_name)
  WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1) GROUP BY 1, 2
),
d AS ({DUPLICATE_ROWS_SQL})
SELECT file_id, 'sparse_column' AS issue, column_name, round(100.0 * null_count / total_rows, 2) AS value
FROM s WHERE 100.0 * null_count / total_rows > 50
UNION ALL SELECT file_id, 'duplicate_rows', NULL, duplicate_rows FROM d WHERE duplicate_rows > 0
UNION ALL SELECT file_id, 'numeric_text', column_name, NULL FROM s WHERE kind = 'string' AND total_rows > null_count AND all_number
UNION ALL SELECT file_id, 'outliers', column_name, n FROM o WHERE n > 0
"""

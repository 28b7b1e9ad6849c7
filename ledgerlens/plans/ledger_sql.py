"""Reference SQL (DuckDB dialect) for the ledger reports, used by the tests.

Each constant states, in plain SQL over the stored tables, what one ledger
job returns. `NORMALIZED_LEDGER_SQL` is the ledger normalization written
independently of the Spark expressions: strip white space, read dates with
the ordered formats (each only on text of its shape), parse money text,
and map type codes.
"""

from __future__ import annotations

from ledgerlens.functions.expressions import WHITESPACE

_WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)


def _strip(x: str) -> str:
    return f"trim({x}, {_WS})"


# (shape, strptime format) pairs in the order dates are tried.
_DATE_ATTEMPTS = [
    (r"^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}$", "%Y-%m-%dT%H:%M:%S"),
    (r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$", "%Y-%m-%d %H:%M:%S"),
    (r"^\d{4}-\d{1,2}-\d{1,2}$", "%Y-%m-%d"),
    (r"^\d{4}/\d{1,2}/\d{1,2}$", "%Y/%m/%d"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "%m/%d/%Y"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "%d/%m/%Y"),
    (r"^\d{1,2}-[A-Za-z]{3}-\d{4}$", "%d-%b-%Y"),
    (r"^[A-Za-z]{3} \d{1,2}, \d{4}$", "%b %d, %Y"),
    (r"^\d{4}-\d{1,2}$", "%Y-%m"),
]


def _date_ts(x: str) -> str:
    s = _strip(x)
    parts = [f"CASE WHEN regexp_matches({s}, '{shape}') THEN try_strptime({s}, '{fmt}') END" for shape, fmt in _DATE_ATTEMPTS]
    return "coalesce(" + ", ".join(parts) + ")"


def _amount(x: str) -> str:
    cleaned = f"replace(translate({_strip(x)}, '$£€₹¥', ''), ',', '')"
    return (
        f"CASE WHEN regexp_matches({cleaned}, '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$') "
        f"THEN TRY_CAST({cleaned} AS DOUBLE) END"
    )


def _txn_type(x: str) -> str:
    s = _strip(x)
    return f"CASE WHEN {s} IN ('C', 'CR') THEN 'Credit' WHEN {s} IN ('D', 'DR') THEN 'Debit' ELSE {s} END"


NORMALIZED_LEDGER_SQL = f"""
SELECT file_id, line_no, txn_id, account, customer_id,
       strftime({_date_ts('transaction_date')}, '%Y-%m-%d') AS transaction_date,
       {_amount('amount')} AS amount,
       {_txn_type('transaction_type')} AS transaction_type,
       region, transaction_count, memo, loaded_at
FROM ledger_entries
"""

DAILY_ACCOUNT_CREDIT_DEBIT_SQL = f"""
WITH n AS ({NORMALIZED_LEDGER_SQL})
SELECT account, transaction_date,
       coalesce(sum(amount) FILTER (WHERE transaction_type = 'Credit'), 0)::DOUBLE AS credit_total,
       coalesce(sum(amount) FILTER (WHERE transaction_type = 'Debit'), 0)::DOUBLE AS debit_total,
       count(*) FILTER (WHERE transaction_type = 'Credit')::BIGINT AS credit_count,
       count(*) FILTER (WHERE transaction_type = 'Debit')::BIGINT AS debit_count
FROM n
WHERE account IS NOT NULL AND transaction_date IS NOT NULL AND transaction_type IN ('Credit', 'Debit')
GROUP BY account, transaction_date
"""

TRANSACTION_SUMMARY_SQL = f"""
WITH n AS ({NORMALIZED_LEDGER_SQL})
SELECT account, transaction_type, transaction_date,
       coalesce(sum(amount), 0)::DOUBLE AS amount_sum, count(amount)::BIGINT AS amount_count,
       avg(amount) AS amount_mean, count(*)::BIGINT AS transaction_type_count
FROM n
WHERE account IS NOT NULL AND transaction_type IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY 1, 2, 3
"""

CUSTOMER_SUMMARY_SQL = f"""
WITH n AS ({NORMALIZED_LEDGER_SQL})
SELECT customer_id, substr(transaction_date, 1, 7) AS month,
       coalesce(sum(amount), 0)::DOUBLE AS amount_sum, count(amount)::BIGINT AS amount_count,
       count(DISTINCT transaction_type)::BIGINT AS transaction_type_unique_count
FROM n
WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY 1, 2
"""

REGIONAL_SUMMARY_SQL = f"""
WITH n AS ({NORMALIZED_LEDGER_SQL})
SELECT region, substr(transaction_date, 1, 4) || '-Q' || quarter(CAST(transaction_date AS DATE)) AS quarter,
       coalesce(sum(amount), 0)::DOUBLE AS amount_sum, avg(amount) AS amount_mean,
       coalesce(sum(transaction_count), 0)::BIGINT AS transaction_count_sum
FROM n
WHERE region IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY 1, 2
"""

PIVOT_REGION_BY_COUNT_SQL = f"""
WITH n AS ({NORMALIZED_LEDGER_SQL})
SELECT region,
       coalesce(sum(amount) FILTER (WHERE transaction_count = 1), 0)::DOUBLE AS amount_1,
       coalesce(sum(amount) FILTER (WHERE transaction_count = 2), 0)::DOUBLE AS amount_2,
       coalesce(sum(amount) FILTER (WHERE transaction_count = 3), 0)::DOUBLE AS amount_3,
       coalesce(sum(amount) FILTER (WHERE transaction_count = 4), 0)::DOUBLE AS amount_4
FROM n
WHERE region IS NOT NULL AND transaction_count IS NOT NULL
GROUP BY region
"""

FINANCIAL_STATS_SQL = f"""
WITH n AS ({NORMALIZED_LEDGER_SQL})
SELECT coalesce(sum(amount), 0)::DOUBLE AS total,
       coalesce(sum(amount) FILTER (WHERE amount > 0), 0)::DOUBLE AS positive_sum,
       coalesce(sum(amount) FILTER (WHERE amount < 0), 0)::DOUBLE AS negative_sum,
       count(*) FILTER (WHERE amount > 0)::BIGINT AS positive_count,
       count(*) FILTER (WHERE amount < 0)::BIGINT AS negative_count,
       count(*) FILTER (WHERE amount = 0)::BIGINT AS zero_count
FROM n
"""

GROUP_BY_REGION_SQL = f"""
WITH n AS ({NORMALIZED_LEDGER_SQL})
SELECT region, coalesce(sum(amount), 0)::DOUBLE AS amount FROM n WHERE region IS NOT NULL GROUP BY region
"""

SUMMARY_STATS_SQL = f"""
WITH n AS ({NORMALIZED_LEDGER_SQL}),
cells AS (
  SELECT 'amount' AS column_name, amount AS v FROM n
  UNION ALL SELECT 'transaction_count', CAST(transaction_count AS DOUBLE) FROM n
)
SELECT column_name, count(v)::BIGINT AS count, avg(v) AS mean, quantile_cont(v, 0.5) AS median,
       stddev_samp(v) AS std, min(v) AS min, max(v) AS max,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.75) AS q75,
       (count(*) - count(v))::BIGINT AS null_count,
       round(100.0 * (count(*) - count(v)) / count(*), 2) AS null_percentage
FROM cells GROUP BY column_name HAVING count(v) > 0
"""

RESAMPLE_MONTHLY_SQL = f"""
WITH n AS ({NORMALIZED_LEDGER_SQL}),
b AS (
  SELECT last_day(CAST(transaction_date AS DATE)) AS d, coalesce(sum(amount), 0) AS s
  FROM n WHERE transaction_date IS NOT NULL GROUP BY 1
),
spine AS (
  SELECT last_day(CAST(m AS DATE)) AS d
  FROM (SELECT min(d) AS lo, max(d) AS hi FROM b),
       generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH) AS t(m)
)
SELECT spine.d AS transaction_date, coalesce(b.s, 0)::DOUBLE AS amount_sum
FROM spine LEFT JOIN b USING (d)
"""

FLAG_THRESHOLD_SQL = f"""
WITH n AS ({NORMALIZED_LEDGER_SQL})
SELECT file_id, line_no, loaded_at, amount, coalesce(amount > 5000, false) AS high_amount_flag FROM n
"""

FLAG_IQR_SQL = f"""
WITH n AS ({NORMALIZED_LEDGER_SQL}),
q AS (SELECT quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3 FROM n)
SELECT file_id, line_no, loaded_at, amount,
       coalesce(amount < q1 - 1.5 * (q3 - q1) OR amount > q3 + 1.5 * (q3 - q1), false) AS amount_outlier
FROM n, q
"""

DROP_MISSING_SQL = f"""
WITH n AS ({NORMALIZED_LEDGER_SQL})
SELECT * FROM n
WHERE file_id IS NOT NULL AND line_no IS NOT NULL AND txn_id IS NOT NULL AND account IS NOT NULL
  AND customer_id IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL
  AND transaction_type IS NOT NULL AND region IS NOT NULL AND transaction_count IS NOT NULL
  AND memo IS NOT NULL AND loaded_at IS NOT NULL
"""

_N = f"WITH n AS ({NORMALIZED_LEDGER_SQL})"

GROUP_BY_REGION_ALL_FUNCTIONS_SQL = f"""
{_N}
SELECT region,
       coalesce(sum(amount), 0)::DOUBLE AS amount_sum, count(amount)::BIGINT AS amount_count,
       avg(amount) AS amount_mean, avg(amount) AS amount_average, quantile_cont(amount, 0.5) AS amount_median,
       min(amount) AS amount_min, max(amount) AS amount_max, stddev_samp(amount) AS amount_std,
       var_samp(amount) AS amount_var,
       first(amount ORDER BY file_id, line_no, loaded_at) AS amount_first,
       first(amount ORDER BY file_id DESC, line_no DESC, loaded_at DESC) AS amount_last,
       count(DISTINCT amount)::BIGINT AS amount_unique_count
FROM n WHERE region IS NOT NULL GROUP BY region
"""


def _resample_sql(label: str, start: str, step: str, agg: str, empty: str | None, name: str) -> str:
    fill = f"coalesce(b.v, {empty})" if empty is not None else "b.v"
    return f"""
{_N},
d AS (SELECT CAST(transaction_date AS DATE) AS d, amount, transaction_count FROM n WHERE transaction_date IS NOT NULL),
b AS (SELECT {label.format(x="d")} AS lab, {agg} AS v FROM d GROUP BY 1),
spine AS (
  SELECT DISTINCT {label.format(x="CAST(s AS DATE)")} AS lab
  FROM (SELECT min(lab) AS lo, max(lab) AS hi FROM b),
       generate_series({start.format(x="lo")}, {start.format(x="hi")}, INTERVAL {step}) AS t(s)
)
SELECT spine.lab AS transaction_date, {fill} AS {name}
FROM spine LEFT JOIN b USING (lab)
"""


_WEEK_LABEL = "CAST({x} + (6 - (isodow({x}) - 1)) * INTERVAL 1 DAY AS DATE)"
_QUARTER_LABEL = "last_day(CAST(date_trunc('quarter', {x}) + INTERVAL 2 MONTH AS DATE))"

RESAMPLE_WEEKLY_SQL = _resample_sql(_WEEK_LABEL, "date_trunc('week', {x})", "7 DAY", "avg(amount)", None, "amount_mean")
RESAMPLE_DAILY_MEDIAN_SQL = _resample_sql("{x}", "{x}", "1 DAY", "quantile_cont(amount, 0.5)", None, "amount_median")
RESAMPLE_YEARLY_MAX_SQL = _resample_sql("make_date(year({x}), 12, 31)", "date_trunc('year', {x})", "1 YEAR", "max(amount)", None, "amount_max")
RESAMPLE_QUARTERLY_COUNT_SQL = _resample_sql(_QUARTER_LABEL, "date_trunc('quarter', {x})", "3 MONTH", "count(amount)", "0", "amount_count")

RESAMPLE_MULTI_SQL = f"""
{_N},
d AS (SELECT CAST(transaction_date AS DATE) AS d, amount, transaction_count FROM n WHERE transaction_date IS NOT NULL),
b AS (SELECT {_QUARTER_LABEL.format(x="d")} AS lab, coalesce(sum(amount), 0) AS a, coalesce(sum(transaction_count), 0) AS c FROM d GROUP BY 1),
spine AS (
  SELECT DISTINCT {_QUARTER_LABEL.format(x="CAST(s AS DATE)")} AS lab
  FROM (SELECT min(lab) AS lo, max(lab) AS hi FROM b),
       generate_series(date_trunc('quarter', lo), date_trunc('quarter', hi), INTERVAL 3 MONTH) AS t(s)
)
SELECT spine.lab AS transaction_date, coalesce(b.a, 0)::DOUBLE AS amount_sum, coalesce(b.c, 0)::BIGINT AS transaction_count_sum
FROM spine LEFT JOIN b USING (lab)
"""

SHARE_OF_TOTAL_SQL = f"""
WITH m AS ({RESAMPLE_MONTHLY_SQL}),
top AS (SELECT * FROM m ORDER BY transaction_date LIMIT 10)
SELECT transaction_date, amount_sum,
       CASE WHEN sum(amount_sum) OVER () <> 0 THEN 100.0 * amount_sum / sum(amount_sum) OVER () END AS share_percent
FROM top
"""

TOP_CREDITED_ACCOUNTS_SQL = f"""
{_N},
a AS (
  SELECT account, sum(amount) AS amount_sum, count(*)::BIGINT AS row_count
  FROM n WHERE amount > 0 AND transaction_type = 'Credit' AND account IS NOT NULL GROUP BY account
)
SELECT rank::INTEGER AS rank, account, amount_sum, row_count FROM (
  SELECT *, row_number() OVER (ORDER BY amount_sum DESC, account ASC) AS rank FROM a
) WHERE rank <= 20
"""

PREVIEW_SQL = """
SELECT position::INTEGER AS position, * EXCLUDE (position) FROM (
  SELECT row_number() OVER (ORDER BY loaded_at, file_id, line_no) AS position, * FROM ledger_entries
) WHERE position <= 10
"""

FILL_MEAN_SQL = f"""
{_N},
m AS (SELECT avg(line_no) AS l, avg(customer_id) AS c, avg(amount) AS a, avg(transaction_count) AS t FROM n)
SELECT file_id, coalesce(line_no, l) AS line_no, txn_id, account, coalesce(customer_id, c) AS customer_id,
       transaction_date, coalesce(amount, a) AS amount, transaction_type, region,
       coalesce(transaction_count, t) AS transaction_count, memo, loaded_at
FROM n, m
"""


def _mode(col: str) -> str:
    return f"(SELECT {col} FROM n WHERE {col} IS NOT NULL GROUP BY {col} ORDER BY count(*) DESC, {col} COLLATE \"binary\" ASC LIMIT 1)"


FILL_MODE_SQL = f"""
{_N}
SELECT coalesce(file_id, {_mode('file_id')}) AS file_id, line_no,
       coalesce(txn_id, {_mode('txn_id')}) AS txn_id, coalesce(account, {_mode('account')}) AS account, customer_id,
       coalesce(transaction_date, {_mode('transaction_date')}) AS transaction_date, amount,
       coalesce(transaction_type, {_mode('transaction_type')}) AS transaction_type,
       coalesce(region, {_mode('region')}) AS region, transaction_count,
       coalesce(memo, {_mode('memo')}) AS memo, loaded_at
FROM n
"""


def _fenced(src: str, col: str) -> str:
    return (
        f"(SELECT s.* FROM {src} s, (SELECT quantile_cont({col}, 0.25) AS q1, quantile_cont({col}, 0.75) AS q3 FROM {src}) f "
        f"WHERE s.{col} BETWEEN f.q1 - 1.5 * (f.q3 - f.q1) AND f.q3 + 1.5 * (f.q3 - f.q1))"
    )


REMOVE_OUTLIERS_SQL = f"""
{_N},
s1 AS {_fenced('n', 'line_no')},
s2 AS {_fenced('s1', 'customer_id')},
s3 AS {_fenced('s2', 'amount')},
s4 AS {_fenced('s3', 'transaction_count')}
SELECT * FROM s4
"""

CLEAN_AND_AGGREGATE_SQL = f"""
{_N}
SELECT region, sum(amount) AS amount_sum, avg(amount) AS amount_mean, count(*)::BIGINT AS row_count
FROM n
WHERE account IS NOT NULL AND transaction_type IS NOT NULL AND transaction_date IS NOT NULL
  AND amount IS NOT NULL AND region IS NOT NULL
GROUP BY region
"""

CLEAN_AND_SUMMARIZE_SQL = f"""
{_N},
c AS (
  SELECT * FROM n
  WHERE account IS NOT NULL AND transaction_type IS NOT NULL AND transaction_date IS NOT NULL
    AND amount IS NOT NULL AND region IS NOT NULL AND transaction_count IS NOT NULL
),
cells AS (
  SELECT 'amount' AS column_name, amount AS v FROM c
  UNION ALL SELECT 'transaction_count', CAST(transaction_count AS DOUBLE) FROM c
)
SELECT column_name, count(v)::BIGINT AS count, avg(v) AS mean, quantile_cont(v, 0.5) AS median,
       stddev_samp(v) AS std, min(v) AS min, max(v) AS max,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.75) AS q75,
       (count(*) - count(v))::BIGINT AS null_count,
       round(100.0 * (count(*) - count(v)) / count(*), 2) AS null_percentage
FROM cells GROUP BY column_name HAVING count(v) > 0
"""

FLAG_ZSCORE_SQL = f"""
{_N},
s AS (SELECT avg(amount) AS m, stddev_samp(amount) AS sd FROM n)
SELECT file_id, line_no, loaded_at, amount,
       coalesce(CASE WHEN sd > 0 THEN abs(amount - m) / sd > 3 END, false) AS amount_zscore_flag
FROM n, s
"""

FLAG_REGEX_SQL = f"""
{_N}
SELECT file_id, line_no, loaded_at, memo, coalesce(regexp_matches(memo, '^Ref [0-9]+'), false) AS memo_ref_flag FROM n
"""

FLAG_EXACT_SQL = f"""
{_N}
SELECT file_id, line_no, loaded_at, transaction_type, coalesce(transaction_type = 'FEE', false) AS fee_flag FROM n
"""

FLAG_CONTAINS_SQL = f"""
{_N}
SELECT file_id, line_no, loaded_at, memo, coalesce(contains(memo, 'inv/2025'), false) AS memo_inv_flag FROM n
"""

TEXT_FILTER_SQL = f"""
{_N}
SELECT * FROM n WHERE contains(lower(region), 'europe') AND contains(lower(memo), 'ka')
"""

TO_DATETIME_SQL = f"""
SELECT file_id, line_no, loaded_at, {_date_ts('transaction_date')} AS transaction_ts FROM ledger_entries
"""

NORMALIZE_STEPS_SQL = f"""
SELECT file_id, line_no, txn_id, account, customer_id,
       strftime({_date_ts('transaction_date')}, '%Y-%m-%d') AS transaction_date,
       {_amount('amount')} AS amount, transaction_type, {_strip('region')} AS region,
       CAST(transaction_count AS DOUBLE) AS transaction_count, memo, loaded_at
FROM ledger_entries
"""

NORMALIZE_CUSTOM_SQL = f"""
SELECT file_id, line_no, txn_id, account, customer_id,
       strftime({_date_ts('transaction_date')}, '%d/%m/%Y') AS transaction_date,
       {_amount('amount')} AS amount,
       CASE transaction_type WHEN 'C' THEN 'Credit' WHEN 'D' THEN 'Debit' ELSE transaction_type END AS txn_type,
       CASE region WHEN 'EUROPE' THEN 'Europe' WHEN 'NORTH AMERICA' THEN 'North America' ELSE region END AS region,
       transaction_count <> 0 AS transaction_count, memo, loaded_at
FROM ledger_entries
"""

ISO_DATES_STRICT_SQL = f"""
WITH p AS (
  SELECT file_id, line_no, loaded_at, transaction_date AS raw,
         strftime({_date_ts('transaction_date')}, '%Y-%m-%d') AS iso
  FROM ledger_entries
),
f AS (SELECT file_id, bool_or(raw IS NOT NULL AND iso IS NULL) AS failed FROM p GROUP BY file_id)
SELECT file_id, line_no, loaded_at, CASE WHEN failed THEN raw ELSE iso END AS transaction_date, failed AS date_step_failed
FROM p JOIN f USING (file_id)
"""

NORMALIZATION_AUDIT_SQL = f"""
WITH n AS (
  SELECT transaction_date AS d_in, strftime({_date_ts('transaction_date')}, '%Y-%m-%d') AS d_out,
         amount AS a_in, {_amount('amount')} AS a_out,
         transaction_type AS t_in, {_txn_type('transaction_type')} AS t_out
  FROM ledger_entries
)
SELECT 'iso_dates' AS step, 'transaction_date' AS column_name, count(d_in)::BIGINT AS non_null_in,
       count(*) FILTER (WHERE d_out IS NOT NULL AND d_out <> d_in)::BIGINT AS changed_cells,
       count(*) FILTER (WHERE d_in IS NOT NULL AND d_out IS NULL)::BIGINT AS failed_cells FROM n
UNION ALL
SELECT 'parse_amounts', 'amount', count(a_in),
       count(*) FILTER (WHERE a_out IS NOT NULL AND NOT regexp_matches({_strip('a_in')}, '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$')),
       count(*) FILTER (WHERE a_in IS NOT NULL AND a_out IS NULL) FROM n
UNION ALL
SELECT 'normalize_txn_type', 'transaction_type', count(t_in),
       count(*) FILTER (WHERE t_out IS NOT NULL AND t_out <> t_in),
       count(*) FILTER (WHERE t_in IS NOT NULL AND t_out IS NULL) FROM n
"""

CHART_SERIES_SQL = f"""
WITH r AS (
  SELECT *, (row_number() OVER (PARTITION BY file_id ORDER BY line_no, loaded_at) - 1) AS row_index,
         TRY_CAST(regexp_extract(ltrim(amount, {_WS}), '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?', 0) AS DOUBLE) AS lead
  FROM ledger_entries
)
SELECT file_id, row_index::BIGINT AS row_index, coalesce(transaction_date, CAST(row_index AS VARCHAR)) AS x,
       CASE WHEN lead IS NULL OR lead = 0 THEN 0 ELSE lead END AS y
FROM r
"""

FLAG_SUMMARY_SQL = f"""
{_N},
s AS (SELECT quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3, avg(amount) AS m, stddev_samp(amount) AS sd FROM n),
f AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE amount > 5000) AS high_amount,
         count(*) FILTER (WHERE amount < 0) AS negative_amount,
         count(*) FILTER (WHERE amount = 0) AS zero_amount,
         count(*) FILTER (WHERE amount >= 10000) AS round_thousand,
         count(*) FILTER (WHERE amount < q1 - 1.5 * (q3 - q1) OR amount > q3 + 1.5 * (q3 - q1)) AS amount_outlier_iqr,
         count(*) FILTER (WHERE sd > 0 AND abs(amount - m) / sd > 3) AS amount_outlier_z,
         count(*) FILTER (WHERE regexp_matches(memo, '^Ref [0-9]+')) AS memo_ref_number,
         count(*) FILTER (WHERE transaction_type = 'FEE') AS fee_type,
         count(*) FILTER (WHERE contains(memo, 'inv/2025')) AS memo_literal_dot,
         count(*) FILTER (WHERE contains(account, 'ACC-0000')) AS account_hot
  FROM n, s
)
SELECT rule_name, flagged_count::BIGINT AS flagged_count, total::BIGINT AS total_count,
       CASE WHEN total > 0 THEN 100.0 * flagged_count / total END AS percentage
FROM f UNPIVOT (flagged_count FOR rule_name IN (high_amount, negative_amount, zero_amount, round_thousand,
                amount_outlier_iqr, amount_outlier_z, memo_ref_number, fee_type, memo_literal_dot, account_hot))
"""

_RULE_NORMALIZED = f"""
WITH n AS (
  SELECT file_id, line_no, txn_id, account, customer_id,
         strftime({_date_ts('transaction_date')}, '%Y-%m-%d') AS transaction_date,
         {_amount('amount')} AS amount,
         CASE WHEN transaction_type IN ('C', 'CR') THEN 'Credit' WHEN transaction_type IN ('D', 'DR') THEN 'Debit'
              ELSE transaction_type END AS transaction_type,
         region, transaction_count, memo, loaded_at
  FROM ledger_entries
),
q AS (SELECT quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3 FROM n)"""

APPLY_STORED_RULES_SQL = f"""
{_RULE_NORMALIZED}
SELECT n.*, coalesce(amount > 5000, false) AS high_amount_flag,
       coalesce(amount < q1 - 1.5 * (q3 - q1) OR amount > q3 + 1.5 * (q3 - q1), false) AS amount_outlier_iqr,
       coalesce(regexp_matches(memo, '^Ref [0-9]+'), false) AS memo_ref_number,
       coalesce(transaction_type = 'FEE', false) AS fee_type
FROM n, q
"""

LEDGER_TEMPLATES_SQL = f"""
{_RULE_NORMALIZED}
SELECT n.*, coalesce(amount > 5000, false) AS high_amount_flag,
       coalesce(amount < q1 - 1.5 * (q3 - q1) OR amount > q3 + 1.5 * (q3 - q1), false) AS amount_outlier
FROM n, q
"""

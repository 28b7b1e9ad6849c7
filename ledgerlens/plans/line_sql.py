"""Reference SQL (DuckDB dialect) for reports over ledger lines that count once, used by the tests."""

from ledgerlens.plans.ledger_sql import NORMALIZED_LEDGER_SQL

CURRENT_LEDGER_SQL = f"""
WITH n AS ({NORMALIZED_LEDGER_SQL}),
versions AS (
  SELECT *, row_number() OVER (PARTITION BY file_id, line_no ORDER BY loaded_at DESC) AS latest,
         first_value(amount) OVER (PARTITION BY file_id, line_no ORDER BY loaded_at) AS first_amount
  FROM (SELECT DISTINCT * FROM n)
),
counts AS (SELECT file_id, line_no, count(DISTINCT loaded_at)::BIGINT AS version_count FROM n GROUP BY 1, 2)
SELECT versions.* EXCLUDE (latest), version_count FROM versions JOIN counts USING (file_id, line_no) WHERE latest = 1
"""

ACCOUNT_BALANCES_SQL = f"""
WITH c AS ({CURRENT_LEDGER_SQL}),
days AS (
  SELECT account, CAST(transaction_date AS DATE) AS transaction_date, count(*)::BIGINT AS entry_count, sum(amount) AS day_total
  FROM c WHERE account IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2
)
SELECT account, transaction_date, entry_count, round(day_total, 6) AS day_total,
       round(sum(day_total) OVER (PARTITION BY account ORDER BY transaction_date), 6) AS balance
FROM days
"""

REPEATED_BOOKINGS_SQL = f"""
WITH c AS ({CURRENT_LEDGER_SQL}),
known AS (
  SELECT * FROM c
  WHERE account IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL AND transaction_type IS NOT NULL
),
groups AS (
  SELECT account, transaction_date, amount, transaction_type, count(*)::BIGINT AS line_count,
         count(DISTINCT file_id)::BIGINT AS upload_count
  FROM known GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
)
SELECT file_id, line_no, txn_id, account, transaction_date, amount, transaction_type, line_count, upload_count
FROM known JOIN groups USING (account, transaction_date, amount, transaction_type)
"""

RESAMPLE_QUARTER_HOURS_SQL = f"""
WITH n AS ({NORMALIZED_LEDGER_SQL}),
sums AS (SELECT time_bucket(INTERVAL 15 MINUTE, loaded_at) AS t, sum(amount) AS total FROM n GROUP BY 1)
SELECT t AS bucket_start, round(coalesce(total, 0), 6)::DOUBLE AS amount_sum
FROM (SELECT unnest(generate_series(min(t), max(t), INTERVAL 15 MINUTE)) AS t FROM sums) LEFT JOIN sums USING (t)
"""

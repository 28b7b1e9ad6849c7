"""Reference SQL (DuckDB dialect) for the usage reports, used by the tests.

Each constant states in plain SQL over the stored catalog, log and session
tables what one usage job returns.
"""

FOLDED_OPERATION = """CASE WHEN operation_type IN ('file_upload', 'api_upload', 'url_upload', 'json_upload') THEN 'upload'
     WHEN operation_type = 'normalization' THEN 'normalize'
     WHEN operation_type = 'aggregation' THEN 'aggregate' ELSE operation_type END"""

USAGE_OVERVIEW_SQL = """
SELECT user_id, count(*)::BIGINT AS total_files, round(coalesce(sum(file_size / 1048576.0), 0), 2) AS total_size_mb,
       count(*) FILTER (WHERE NOT coalesce(is_processed, false))::BIGINT AS uploaded,
       count(*) FILTER (WHERE coalesce(is_processed, false))::BIGINT AS processed,
       count(*) FILTER (WHERE coalesce(is_normalized, false))::BIGINT AS normalized,
       count(*) FILTER (WHERE coalesce(is_aggregated, false))::BIGINT AS aggregated
FROM file_uploads GROUP BY user_id
"""

SIZE_STATS_SQL = """
SELECT user_id, sum(file_size / 1048576.0) AS total_mb, avg(file_size / 1048576.0) AS mean_mb,
       quantile_cont(file_size / 1048576.0, 0.5) AS median_mb, max(file_size / 1048576.0) AS max_mb,
       min(file_size / 1048576.0) AS min_mb
FROM file_uploads GROUP BY user_id
"""

FILE_TYPE_DISTRIBUTION_SQL = """
SELECT user_id, file_type, count(*)::BIGINT AS file_count FROM file_uploads GROUP BY 1, 2
"""

OPERATION_DISTRIBUTION_SQL = f"""
SELECT user_id, {FOLDED_OPERATION} AS operation_type, count(*)::BIGINT AS operation_count
FROM processing_logs GROUP BY 1, 2
"""

OPERATION_STATS_SQL = """
SELECT user_id, count(*)::BIGINT AS total_operations,
       count(*) FILTER (WHERE operation_status = 'success')::BIGINT AS successful,
       count(*) FILTER (WHERE operation_status IN ('failed', 'error'))::BIGINT AS failed,
       100.0 * count(*) FILTER (WHERE operation_status = 'success') / count(*) AS success_rate_percent,
       avg(processing_time_ms) FILTER (WHERE processing_time_ms <> 0) AS avg_time_ms,
       quantile_cont(processing_time_ms, 0.5) FILTER (WHERE processing_time_ms <> 0) AS median_time_ms,
       min(processing_time_ms) FILTER (WHERE processing_time_ms <> 0) AS min_time_ms,
       max(processing_time_ms) FILTER (WHERE processing_time_ms <> 0) AS max_time_ms,
       coalesce(sum(rows_processed) FILTER (WHERE rows_processed <> 0), 0)::BIGINT AS total_rows,
       avg(rows_processed) FILTER (WHERE rows_processed <> 0) AS avg_rows,
       max(rows_processed) FILTER (WHERE rows_processed <> 0) AS max_rows
FROM processing_logs GROUP BY user_id
"""

THROUGHPUT_SQL = """
WITH s AS (
  SELECT user_id,
         avg(processing_time_ms) FILTER (WHERE operation_status = 'success' AND processing_time_ms <> 0) AS t,
         coalesce(sum(rows_processed) FILTER (WHERE operation_status = 'success'), 0) AS r,
         coalesce(sum(processing_time_ms) FILTER (WHERE operation_status = 'success'), 0) / 1000.0 AS secs
  FROM processing_logs GROUP BY user_id
)
SELECT user_id, coalesce(round(t, 2), 0) AS avg_processing_time_ms, r::BIGINT AS total_rows_processed,
       round(secs, 2) AS total_processing_time_seconds,
       CASE WHEN secs > 0 THEN round(r / secs, 2) ELSE 0 END AS throughput_rows_per_second
FROM s
"""

SUCCESS_RATE_TREND_SQL = """
SELECT user_id, CAST(created_at AS DATE) AS day,
       count(*) FILTER (WHERE operation_status = 'success')::BIGINT AS successes, count(*)::BIGINT AS total,
       100.0 * count(*) FILTER (WHERE operation_status = 'success') / count(*) AS rate_percent
FROM processing_logs GROUP BY 1, 2
"""

ACTIVE_SESSIONS_SQL = """
SELECT user_id, count(*) FILTER (WHERE is_active)::BIGINT AS active_sessions, count(*)::BIGINT AS total_sessions
FROM user_sessions GROUP BY user_id
UNION ALL
SELECT NULL, count(*) FILTER (WHERE is_active)::BIGINT, count(*)::BIGINT FROM user_sessions
"""

DATASET_OPERATIONS_SQL = """
SELECT id, file_id, user_id, operation_type, operation_status, created_at
FROM processing_logs l
WHERE EXISTS (SELECT 1 FROM file_uploads f WHERE f.file_id = l.file_id AND f.user_id = l.user_id)
"""

RECENT_ACTIVITY_SQL = """
SELECT user_id, rank::INTEGER AS rank, id, file_id, operation_type, operation_status, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) AS rank FROM processing_logs
) WHERE rank <= 10
"""

PAGE_UPLOADS_SQL = """
SELECT user_id, position::INTEGER AS position, file_id, original_filename, created_at, total_count FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, file_id DESC) AS position,
         count(*) OVER (PARTITION BY user_id) AS total_count
  FROM file_uploads
) WHERE position BETWEEN 1 AND 50
"""

DAILY_ACTIVITY_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2025-01-01', DATE '2026-06-30', INTERVAL 1 DAY) t(d)),
u AS (SELECT CAST(created_at AS DATE) AS day, count(*) AS n FROM file_uploads GROUP BY 1),
o AS (SELECT CAST(created_at AS DATE) AS day, count(*) AS n FROM processing_logs GROUP BY 1)
SELECT days.day, coalesce(u.n, 0)::BIGINT AS uploads, coalesce(o.n, 0)::BIGINT AS operations
FROM days LEFT JOIN u USING (day) LEFT JOIN o USING (day)
"""

WEEKLY_TRENDS_SQL = """
WITH u AS (SELECT user_id, CAST(date_trunc('week', created_at) AS DATE) AS week, count(*) AS n FROM file_uploads GROUP BY 1, 2),
o AS (SELECT user_id, CAST(date_trunc('week', created_at) AS DATE) AS week, count(*) AS n FROM processing_logs GROUP BY 1, 2)
SELECT coalesce(u.user_id, o.user_id) AS user_id, coalesce(u.week, o.week) AS week,
       coalesce(u.n, 0)::BIGINT AS uploads, coalesce(o.n, 0)::BIGINT AS operations
FROM u FULL OUTER JOIN o ON u.user_id = o.user_id AND u.week = o.week
"""

HOURLY_OPERATIONS_SQL = """
WITH c AS (SELECT date_trunc('hour', created_at) AS hour_start, count(*) AS n FROM processing_logs GROUP BY 1),
s AS (SELECT h AS hour_start FROM (SELECT min(hour_start) lo, max(hour_start) hi FROM c), generate_series(lo, hi, INTERVAL 1 HOUR) t(h))
SELECT s.hour_start, coalesce(c.n, 0)::BIGINT AS id_count FROM s LEFT JOIN c USING (hour_start)
"""

SCOPE_USER_DAYS_SQL = """
SELECT id, file_id, operation_type, operation_status, processing_time_ms, rows_processed, created_at
FROM processing_logs
WHERE user_id = 'BWS2aMb2dd7pdMqpZflUZD0JbQFf'
  AND created_at BETWEEN TIMESTAMP '2026-06-01 00:00:00' - INTERVAL 30 DAY AND TIMESTAMP '2026-06-01 00:00:00'
"""

SCHEMA_STATS_SQL = """
WITH p AS (
  SELECT user_id, CAST(schema AS JSON) AS j FROM file_uploads WHERE json_valid(schema)
)
SELECT user_id, count(*)::BIGINT AS profiled_files,
       sum(coalesce(TRY_CAST(j->>'$.total_rows' AS BIGINT), 0))::BIGINT AS total_rows,
       sum(coalesce(TRY_CAST(j->>'$.total_rows' AS BIGINT), 0)) / count(*) AS avg_rows,
       sum(CASE WHEN json_type(j, '$.column_types') = 'OBJECT' THEN len(json_keys(j, '$.column_types')) ELSE 0 END)::BIGINT AS total_columns,
       sum(CASE WHEN json_type(j, '$.column_types') = 'OBJECT' THEN len(json_keys(j, '$.column_types')) ELSE 0 END) / count(*) AS avg_columns
FROM p GROUP BY user_id
"""

QUALITY_INSIGHTS_SQL = """
WITH f AS (
  SELECT user_id, file_size, is_processed,
         CASE WHEN json_valid(schema) THEN coalesce(json_extract(schema, '$.issues'), json_extract(schema, '$.data_quality')) END AS issues
  FROM file_uploads
)
SELECT user_id, round(avg(file_size / 1048576.0), 2) AS avg_size_mb,
       count(*) FILTER (WHERE NOT coalesce(is_processed, false))::BIGINT AS unprocessed,
       coalesce(bool_or(json_type(issues, '$.null_columns') = 'ARRAY' AND json_array_length(issues, '$.null_columns') > 0), false) AS has_missing_data,
       coalesce(bool_or(TRY_CAST(json_extract(issues, '$.duplicate_rows') AS DOUBLE) > 0), false) AS has_duplicates
FROM f GROUP BY user_id
"""

_USERS = """users AS (
  SELECT user_id FROM user_sessions UNION SELECT user_id FROM file_uploads UNION SELECT user_id FROM processing_logs
)"""

RECENT_PERFORMANCE_SQL = f"""
WITH {_USERS},
w AS (
  SELECT * FROM processing_logs
  WHERE created_at BETWEEN TIMESTAMP '2026-06-01 00:00:00' - INTERVAL 7 DAY AND TIMESTAMP '2026-06-01 00:00:00'
    AND processing_time_ms IS NOT NULL
),
a AS (
  SELECT user_id, count(*) AS n, round(avg(processing_time_ms), 2) AS t, coalesce(sum(rows_processed), 0) AS r,
         round(100.0 * count(*) FILTER (WHERE operation_status = 'success') / count(*), 2) AS rate
  FROM w GROUP BY user_id
)
SELECT users.user_id, coalesce(n, 0)::BIGINT AS total_operations, coalesce(t, 0) AS avg_processing_time_ms,
       coalesce(r, 0)::BIGINT AS total_rows_processed, coalesce(rate, 100) AS success_rate_percent
FROM users LEFT JOIN a USING (user_id)
"""

_FACTS = f"""{_USERS},
facts AS (
  SELECT user_id, count(*) AS n_files, avg(file_size) AS mean_size,
         count(*) FILTER (WHERE NOT coalesce(is_processed, false)) AS unprocessed,
         count(*) FILTER (WHERE coalesce(is_processed, false) AND NOT coalesce(is_normalized, false)) AS not_normalized,
         count(*) FILTER (WHERE coalesce(is_normalized, false) AND NOT coalesce(is_aggregated, false)) AS not_aggregated
  FROM file_uploads GROUP BY user_id
),
recent AS (
  SELECT user_id, {FOLDED_OPERATION} AS op FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) AS r FROM processing_logs
  ) WHERE r <= 10
),
gap AS (
  SELECT user_id FROM recent GROUP BY user_id HAVING bool_or(op = 'upload') AND NOT bool_or(op = 'normalize')
),
j AS (
  SELECT users.user_id, coalesce(n_files, 0) AS n_files, mean_size, coalesce(unprocessed, 0) AS unprocessed,
         coalesce(not_normalized, 0) AS not_normalized, coalesce(not_aggregated, 0) AS not_aggregated,
         gap.user_id IS NOT NULL AS workflow_gap
  FROM users LEFT JOIN facts USING (user_id) LEFT JOIN gap ON gap.user_id = users.user_id
)"""

USAGE_INSIGHTS_SQL = f"""
WITH {_FACTS}
SELECT user_id, 'onboarding' AS insight, 'high' AS priority, NULL::DOUBLE AS value FROM j WHERE n_files = 0
UNION ALL SELECT user_id, 'large_files', 'medium', round(mean_size / 1048576.0, 1) FROM j WHERE n_files > 0 AND mean_size > 52428800
UNION ALL SELECT user_id, 'unprocessed_files', 'high', unprocessed FROM j WHERE n_files > 0 AND unprocessed > 0
UNION ALL SELECT user_id, 'complete_workflow', 'medium', NULL FROM j WHERE n_files > 0 AND workflow_gap
"""

RECOMMENDATIONS_SQL = f"""
WITH {_FACTS}
SELECT user_id, 'upload' AS type, 'medium' AS priority, n_files::BIGINT AS file_count FROM j WHERE n_files < 5
UNION ALL SELECT user_id, 'processing', 'high', unprocessed::BIGINT FROM j WHERE unprocessed > 0
UNION ALL SELECT user_id, 'normalization', 'medium', not_normalized::BIGINT FROM j WHERE not_normalized > 0
UNION ALL SELECT user_id, 'aggregation', 'low', not_aggregated::BIGINT FROM j WHERE not_aggregated > 0
UNION ALL SELECT user_id, 'workflow', 'medium', NULL::BIGINT FROM j WHERE workflow_gap
"""

DATASETS_WITH_RECENT_OPS_SQL = """
WITH u AS (
  SELECT * FROM (
    SELECT user_id, file_id, original_filename,
           row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, file_id DESC) AS upload_rank
    FROM file_uploads
  ) WHERE upload_rank <= 10
),
l AS (
  SELECT * FROM (
    SELECT l.user_id, l.file_id, l.id AS log_id, l.operation_type, l.operation_status, l.created_at AS log_created_at,
           row_number() OVER (PARTITION BY l.user_id, l.file_id ORDER BY l.created_at DESC, l.id DESC) AS log_rank
    FROM processing_logs l
  ) WHERE log_rank <= 5
)
SELECT u.user_id, u.upload_rank::INTEGER AS upload_rank, u.file_id, u.original_filename, l.log_rank::INTEGER AS log_rank,
       l.log_id, l.operation_type, l.operation_status, l.log_created_at
FROM u LEFT JOIN l ON u.user_id = l.user_id AND u.file_id = l.file_id
"""

REGISTER_UPLOAD_PROFILES_SQL = """
WITH c AS (SELECT file_id, count(*) AS n FROM ledger_entries GROUP BY file_id)
SELECT f.file_id,
       CASE WHEN c.n IS NOT NULL THEN c.n ELSE f.total_rows END::BIGINT AS total_rows,
       CASE WHEN c.n IS NOT NULL THEN 11 ELSE f.total_columns END::INTEGER AS total_columns,
       CASE WHEN c.n IS NOT NULL THEN true ELSE f.is_processed END AS is_processed,
       CASE WHEN c.n IS NOT NULL THEN true ELSE f.is_normalized END AS is_normalized,
       f.is_aggregated
FROM file_uploads f LEFT JOIN c USING (file_id)
"""

ADMIT_INBOX_FILES_SQL = """
WITH e AS (
  SELECT path, length, lower(coalesce(regexp_extract(regexp_extract(path, '[^/]*$', 0), '^.+(\\.[^.]*)$', 1), '')) AS extension
  FROM inbox_files
)
SELECT path, extension,
       extension IN ('.csv', '.xlsx', '.xls', '.json') AND length <= 104857600 AS admitted,
       CASE WHEN extension NOT IN ('.csv', '.xlsx', '.xls', '.json') THEN 'unsupported_type'
            WHEN length > 104857600 THEN 'too_large' END AS reject_reason
FROM e
"""

DETECT_PAYLOAD_FORMAT_SQL = """
SELECT payload_id,
       CASE WHEN ends_with(request_url, '.csv') THEN 'csv'
            WHEN ends_with(request_url, '.xlsx') OR ends_with(request_url, '.xls') THEN 'xlsx'
            WHEN ends_with(request_url, '.json') THEN 'json'
            WHEN coalesce(json_valid(body), false) AND trim(body) <> '' THEN 'json'
            ELSE 'csv' END AS format
FROM api_payloads
"""

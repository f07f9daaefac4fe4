WITH expected AS (
    SELECT log_file, unnest(['shop_a', 'shop_b', 'shop_c']) AS source FROM (SELECT DISTINCT log_file FROM log_lines)
), heard AS (
    SELECT log_file, source, count(*) FILTER (level = 'WARNING') AS warning_count,
           count(*) FILTER (level IN ('ERROR', 'CRITICAL')) AS error_count,
           arg_max(logged_at, line_no) AS last_at, arg_max(message, line_no) AS last_message
    FROM expected
    LEFT JOIN shop_log_records USING (log_file, source)
    GROUP BY log_file, source
)
SELECT log_file, source,
       CASE WHEN last_message IS NULL THEN 'silent' WHEN last_message <> 'Run finished' THEN 'stopped'
            WHEN error_count > 0 THEN 'errors' WHEN warning_count > 0 THEN 'warnings' ELSE 'ok' END AS status,
       warning_count, error_count, last_at, last_message
FROM heard

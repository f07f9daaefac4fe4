SELECT source, date_trunc('hour', logged_at) AS hour_start, count(*) AS record_count,
       count(*) FILTER (level = 'WARNING') AS warning_count,
       count(*) FILTER (level IN ('ERROR', 'CRITICAL')) AS error_count,
       count(*) FILTER (starts_with(message, 'Run started')) AS runs_started,
       count(*) FILTER (message = 'Run finished') AS runs_finished
FROM shop_log_records
GROUP BY ALL

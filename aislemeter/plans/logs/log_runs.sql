WITH numbered AS (
    SELECT *, (count(*) FILTER (starts_with(message, 'Run started'))
               OVER (PARTITION BY log_file, source ORDER BY line_no))::INT AS run_no
    FROM shop_log_records
)
SELECT log_file, source, run_no, arg_min(logged_at, line_no) AS started_at, arg_max(logged_at, line_no) AS ended_at,
       bool_or(message = 'Run finished') AS finished, count(*) FILTER (starts_with(message, 'Saved ')) AS saved_files,
       count(*) FILTER (level = 'INFO') AS info_count, count(*) FILTER (level = 'WARNING') AS warning_count,
       count(*) FILTER (level = 'ERROR') AS error_count, count(*) FILTER (level = 'CRITICAL') AS critical_count
FROM numbered
WHERE run_no > 0
GROUP BY log_file, source, run_no

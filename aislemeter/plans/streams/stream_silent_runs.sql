WITH placed AS (
    SELECT *, max(line_no) FILTER (starts_with(message, 'Run started'))
              OVER (PARTITION BY log_file, source ORDER BY line_no) AS start_line
    FROM shop_log_records
), runs AS (
    SELECT log_file, source, start_line, arg_min(logged_at, line_no) AS started_at,
           arg_max(logged_at, line_no) AS last_at, arg_max(message, line_no) AS last_message,
           start_line < max(start_line) OVER (PARTITION BY log_file, source) AS restarted,
           bool_or(message = 'Run finished') AS finished
    FROM placed
    WHERE start_line IS NOT NULL
    GROUP BY log_file, source, start_line
)
SELECT * EXCLUDE (finished)
FROM runs
WHERE NOT finished AND last_at + INTERVAL 1080 SECONDS < (SELECT max(logged_at) FROM parsed_log_lines)

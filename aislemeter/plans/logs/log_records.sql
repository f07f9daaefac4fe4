WITH attached AS (
    SELECT *, max(line_no) FILTER (logged_at IS NOT NULL) OVER (PARTITION BY log_file ORDER BY line_no) AS record_line
    FROM parsed_log_lines
), details AS (
    SELECT log_file, record_line, string_agg(line_text, chr(10) ORDER BY line_no) AS detail
    FROM attached
    WHERE logged_at IS NULL
    GROUP BY log_file, record_line
)
SELECT log_file, line_no, logged_at, logger, level, code_file, code_line, func, message, detail
FROM attached
LEFT JOIN details USING (log_file, record_line)
WHERE logged_at IS NOT NULL

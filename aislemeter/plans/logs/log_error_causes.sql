WITH errors AS (
    SELECT *, [split_part(line, ':', 1) FOR line IN string_split(detail, chr(10))] AS heads
    FROM log_records
    WHERE level IN ('ERROR', 'CRITICAL')
), explained AS (
    SELECT *, [head FOR head IN heads IF regexp_full_match(head, '[A-Za-z0-9._]*(Error|Exception)')] AS exceptions
    FROM errors
)
SELECT code_file, coalesce(exceptions[-1], 'unknown') AS cause, count(*) AS record_count,
       count(DISTINCT log_file) AS file_count, min(logged_at) AS first_at, max(logged_at) AS last_at
FROM explained
GROUP BY ALL

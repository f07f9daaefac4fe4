WITH matched AS (
    SELECT DISTINCT log_file, line_no, line_text,
           regexp_extract(
               line_text,
               '(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) - ([^ ]+) - ([^ ]+) - ([^ ]+):(\d{1,9}) - ([^ ]+) - (.*)$',
               ['stamp', 'logger', 'level', 'code_file', 'code_line', 'func', 'message']) AS f
    FROM log_lines
)
SELECT log_file, line_no, line_text,
       CASE WHEN f.stamp >= '0001' THEN try_strptime(f.stamp, '%Y-%m-%d %H:%M:%S,%g')::TIMESTAMP END AS logged_at,
       f.logger, f.level, f.code_file, try_cast(f.code_line AS INT) AS code_line, f.func, f.message
FROM matched

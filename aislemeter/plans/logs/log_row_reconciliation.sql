WITH saves AS (
    SELECT source, logged_at, regexp_extract(message, '(?s)^Saved (\d{1,9}) rows for (.*)$', ['n', 'category']) AS f
    FROM shop_log_records
), claimed AS (
    SELECT source, f.category, logged_at::DATE AS price_date, count(*) AS save_count,
           sum(f.n::BIGINT)::BIGINT AS logged_rows
    FROM saves
    WHERE f.n <> ''
    GROUP BY ALL
), compared AS (
    SELECT claimed.*, count(loaded_at) AS loaded_rows
    FROM claimed
    LEFT JOIN observations USING (source, category, price_date)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN loaded_rows = logged_rows THEN 'match' WHEN loaded_rows = 0 THEN 'lost'
            WHEN loaded_rows < logged_rows THEN 'short' ELSE 'surplus' END AS verdict
FROM compared

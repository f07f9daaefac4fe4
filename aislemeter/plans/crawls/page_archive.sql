SELECT source, category, run_date, page_no, fetch_id, fetched_at, page_size, strlen(html) AS html_bytes
FROM judged_fetches
WHERE is_good
QUALIFY row_number() OVER (PARTITION BY source, category, run_date, page_no ORDER BY fetched_at DESC, fetch_id DESC) = 1

SELECT f.fetch_id, f.source, f.http_status, g.fetch_id AS recovered_by, g.fetched_at AS recovered_at
FROM judged_fetches f
LEFT JOIN judged_fetches g
       ON g.is_good AND g.source = f.source AND g.category = f.category AND g.run_date = f.run_date
      AND g.page_no = f.page_no AND g.fetched_at > f.fetched_at AND g.fetched_at <= f.fetched_at + INTERVAL 360 SECONDS
WHERE NOT f.is_good
QUALIFY row_number() OVER (PARTITION BY f.fetch_id ORDER BY g.fetched_at, g.fetch_id) = 1

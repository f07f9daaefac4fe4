WITH tries AS (
    SELECT *, row_number() OVER (PARTITION BY source, category, run_date, page_no ORDER BY fetched_at, fetch_id) AS n
    FROM judged_fetches
), tried_pages AS (
    SELECT source, run_date, count(*) AS fetches, count(*) FILTER (NOT is_good) AS failures,
           min(n) FILTER (is_good) AS first_good,
           (epoch_us(min(fetched_at) FILTER (is_good)) - epoch_us(min(fetched_at))) / 1e6 AS wait
    FROM tries
    GROUP BY source, category, run_date, page_no
)
SELECT source, run_date, sum(fetches)::BIGINT AS fetch_count, sum(failures)::BIGINT AS failed_fetches,
       count(*) AS page_count,
       count(*) FILTER (first_good = 1) AS first_try_pages,
       count(*) FILTER (first_good > 1) AS recovered_pages,
       count(*) FILTER (first_good IS NULL) AS lost_pages,
       avg(wait) FILTER (first_good > 1) AS mean_recovery_seconds
FROM tried_pages
GROUP BY source, run_date

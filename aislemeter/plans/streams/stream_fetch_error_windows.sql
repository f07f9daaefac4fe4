WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, fetched_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM judged_fetches
)
SELECT source, window_start, count(*) AS fetch_count, count(*) FILTER (NOT is_good) AS failed_count,
       count(*) FILTER (http_status IN (403, 429)) AS blocked_count, failed_count / fetch_count AS failed_share
FROM windowed
GROUP BY source, window_start

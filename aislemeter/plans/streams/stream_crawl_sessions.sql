WITH pauses AS (
    SELECT *, fetched_at - lag(fetched_at) OVER (PARTITION BY source, category ORDER BY fetched_at) AS pause
    FROM judged_fetches
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 360 SECONDS)
              OVER (PARTITION BY source, category ORDER BY fetched_at) AS session_no
    FROM pauses
)
SELECT source, category, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS fetch_count,
       count(*) FILTER (NOT is_good) AS failed_count, coalesce(sum(strlen(html)), 0)::BIGINT AS html_bytes
FROM numbered
GROUP BY source, category, session_no

WITH moves AS (
    SELECT DISTINCT source, name_key, price_date,
           CASE WHEN cents > previous_cents THEN 'up' ELSE 'down' END AS direction
    FROM price_changes
    JOIN product_name_keys USING (source, product_id)
), sellers AS (
    SELECT DISTINCT source, name_key FROM product_name_keys
), lags AS (
    SELECT m.source AS leader, s.source AS follower, m.direction, min(f.price_date - m.price_date) AS lag_days
    FROM moves m
    JOIN sellers s ON s.name_key = m.name_key AND s.source <> m.source
    LEFT JOIN moves f ON f.source = s.source AND f.name_key = m.name_key AND f.direction = m.direction
                     AND f.price_date - m.price_date BETWEEN 1 AND 7
    GROUP BY m.source, s.source, m.direction, m.name_key, m.price_date
)
SELECT leader, follower, direction, count(*) AS move_count, count(lag_days) AS followed_count,
       avg(lag_days) AS mean_lag_days
FROM lags
GROUP BY ALL

WITH ends AS (
    SELECT source, product_id, max(price_date) AS last_date FROM daily_prices GROUP BY ALL
), spells AS (
    SELECT source, CASE WHEN cents > previous_cents THEN 'up' ELSE 'down' END AS direction,
           lead(price_date) OVER (PARTITION BY source, product_id ORDER BY price_date) AS next_change,
           (coalesce(next_change, last_date) - price_date)::INT AS duration_days
    FROM price_changes
    JOIN ends USING (source, product_id)
), durations AS (
    SELECT source, direction, duration_days,
           (sum(count(*)) OVER (PARTITION BY source, direction ORDER BY duration_days DESC))::BIGINT AS at_risk,
           count(next_change) AS changed, count(*) - count(next_change) AS censored
    FROM spells
    GROUP BY source, direction, duration_days
)
SELECT *, product(1 - changed / at_risk) OVER (PARTITION BY source, direction ORDER BY duration_days) AS survival
FROM durations

WITH calendar AS (
    SELECT source, product_id, unnest(generate_series(min(price_date), max(price_date), INTERVAL 1 DAY))::DATE AS day
    FROM daily_prices
    GROUP BY source, product_id
)
SELECT c.source, c.product_id, day AS price_date, cents, (day - d.price_date)::INT AS age_days
FROM calendar c
ASOF JOIN daily_prices d ON d.source = c.source AND d.product_id = c.product_id AND day >= d.price_date
WHERE day - d.price_date <= 7

WITH islands AS (
    SELECT *, lag(cents) OVER w AS day_before, lead(cents) OVER w AS day_after,
           row_number() OVER w - row_number() OVER (PARTITION BY product_id, promotion ORDER BY price_date) AS island
    FROM daily_prices
    WHERE source = 'shop_c'
    WINDOW w AS (PARTITION BY product_id ORDER BY price_date)
)
SELECT product_id, min(price_date) AS start_date, max(price_date) AS end_date, promotion, count(*) AS days_seen,
       min(cents) AS low_cents, first(day_before ORDER BY price_date) AS cents_before,
       last(day_after ORDER BY price_date) AS cents_after
FROM islands
WHERE promotion IS NOT NULL
GROUP BY product_id, promotion, island

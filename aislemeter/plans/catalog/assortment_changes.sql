WITH steps AS (
    SELECT source, price_date, lag(price_date) OVER (PARTITION BY source ORDER BY price_date) AS previous_date
    FROM (SELECT DISTINCT source, price_date FROM daily_prices)
    QUALIFY previous_date IS NOT NULL
), sightings AS (
    SELECT *, min(price_date) OVER (PARTITION BY source, product_id) AS first_date FROM daily_prices
), both_days AS (
    SELECT s.*, product_id, CASE WHEN first_date = s.price_date THEN 'new' ELSE 'returned' END AS kind, category, cents
    FROM steps s JOIN sightings d ON d.source = s.source AND d.price_date = s.price_date
    UNION ALL
    SELECT s.*, product_id, 'gone', category, cents
    FROM steps s JOIN sightings d ON d.source = s.source AND d.price_date = s.previous_date
)
SELECT source, product_id, price_date, previous_date, kind, category, cents
FROM both_days
QUALIFY count(*) OVER (PARTITION BY source, product_id, price_date) = 1

WITH products AS (
    SELECT product_id, arg_max(category, price_date) AS category, max(price_date) AS last_seen
    FROM daily_prices
    WHERE source = 'shop_a'
    GROUP BY product_id
), fetched AS (
    SELECT product_id, max(fetched_at) AS last_fetched_at FROM product_pages WHERE html IS NOT NULL GROUP BY product_id
)
SELECT *, CASE WHEN last_fetched_at IS NULL THEN 'never' ELSE 'stale' END AS reason
FROM products
LEFT JOIN fetched USING (product_id)
WHERE last_fetched_at IS NULL OR last_seen - last_fetched_at::DATE > 30

SELECT source, product_id, price_date, category, product_name, cents, min(price_date) OVER w AS first_date
FROM daily_prices
WINDOW w AS (PARTITION BY source, product_id)
QUALIFY price_date = max(price_date) OVER w

SELECT source, product_id, arg_max(category, price_date) AS category
FROM daily_prices
GROUP BY source, product_id

SELECT source, category, price_date, count(*) AS product_count,
       count(*) FILTER (price_date = first_date) AS new_count,
       count(*) FILTER (ratio > 1) AS rise_count, count(*) FILTER (ratio < 1) AS fall_count,
       exp(avg(ln(ratio)) FILTER (ratio > 1)) AS rise_ratio, exp(avg(ln(ratio)) FILTER (ratio < 1)) AS fall_ratio
FROM (SELECT *, min(price_date) OVER (PARTITION BY source, product_id) AS first_date FROM daily_prices)
LEFT JOIN price_changes USING (source, product_id, price_date, category)
GROUP BY source, category, price_date

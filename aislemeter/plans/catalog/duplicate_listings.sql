SELECT source, product_id, price_date, count(*) AS copies, count(DISTINCT category) AS category_count,
       count(DISTINCT loaded_at) AS load_count, min(price) AS min_price, max(price) AS max_price,
       CASE WHEN min_price <> max_price THEN 'conflict' WHEN category_count > 1 THEN 'cross_listed'
            WHEN load_count > 1 THEN 'reloaded' ELSE 'repeated' END AS kind
FROM observations
WHERE problem IS NULL
GROUP BY source, product_id, price_date
HAVING count(*) > 1

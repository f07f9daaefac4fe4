SELECT source, category, price_date, count(*) AS offer_count,
       min(price) AS min_price, avg(price) AS mean_price, max(price) AS max_price
FROM (SELECT DISTINCT source, category, price_date, product_id, price FROM observations WHERE problem IS NULL)
GROUP BY ALL

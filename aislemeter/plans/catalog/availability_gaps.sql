WITH scraped AS (
    SELECT DISTINCT source, category, price_date FROM observations WHERE problem IS NULL
), pairs AS (
    SELECT source, product_id, price_date AS last_seen, lead(price_date) OVER w AS back_on, category,
           cents AS cents_before, lead(cents) OVER w AS cents_after
    FROM daily_prices
    WINDOW w AS (PARTITION BY source, product_id ORDER BY price_date)
)
SELECT source, product_id, last_seen, back_on, category, count(*) AS missed_days, cents_before, cents_after
FROM pairs
JOIN scraped USING (source, category)
WHERE price_date > last_seen AND price_date < back_on
GROUP BY ALL

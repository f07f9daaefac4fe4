WITH sound AS (
    SELECT source, product_id, price_date, cents,
           lag(cents) OVER (PARTITION BY source, product_id ORDER BY price_date) AS cents_before
    FROM daily_prices
    ANTI JOIN price_outliers USING (source, product_id, price_date)
    WHERE source IN ('shop_a', 'shop_b')
), falls AS (
    SELECT source, product_id, price_date AS start_date, cents_before,
           lead(price_date) OVER w AS rise_date, lead(cents) OVER w AS cents_after
    FROM sound
    WHERE 100 * least(cents, cents_before) <= 91 * greatest(cents, cents_before)
    WINDOW w AS (PARTITION BY source, product_id ORDER BY price_date)
    QUALIFY cents < cents_before AND lead(cents > cents_before) OVER w AND rise_date - start_date <= 21
)
SELECT source, product_id, start_date, max(price_date) AS end_date, count(*) AS days_seen, min(cents) AS low_cents,
       falls.cents_before, cents_after
FROM falls
JOIN sound USING (source, product_id)
WHERE price_date >= start_date AND price_date < rise_date
GROUP BY ALL

WITH offers AS (
    SELECT name_key, price_date, source, min(cents) AS cents
    FROM daily_prices
    JOIN product_name_keys USING (source, product_id)
    GROUP BY ALL
)
SELECT name_key, price_date, min(cents) FILTER (source = 'shop_a') AS a_cents,
       min(cents) FILTER (source = 'shop_b') AS b_cents, min(cents) FILTER (source = 'shop_c') AS c_cents,
       first(source ORDER BY cents, source) AS cheapest_source, max(cents) / min(cents) AS gap_ratio
FROM offers
GROUP BY name_key, price_date
HAVING count(*) > 1

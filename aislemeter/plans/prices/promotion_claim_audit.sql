WITH claims AS (
    SELECT product_id, start_date,
           try_cast(regexp_extract(promotion, '(?:^|[^0-9])([0-9]{1,2}) *%', 1) AS INT) AS claimed_percent, low_cents,
           (SELECT min(cents) FROM daily_prices d
            WHERE d.source = 'shop_c' AND d.product_id = s.product_id
              AND s.start_date - d.price_date BETWEEN 1 AND 30) AS prior_low_cents
    FROM promotion_spells s
)
SELECT *,
       CASE WHEN prior_low_cents IS NULL THEN 'no_history'
            WHEN 100 * low_cents <= (101 - claimed_percent) * prior_low_cents THEN 'genuine'
            WHEN low_cents < prior_low_cents THEN 'overstated' ELSE 'no_saving' END AS verdict
FROM claims
WHERE claimed_percent IS NOT NULL

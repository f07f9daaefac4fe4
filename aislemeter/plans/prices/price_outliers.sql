SELECT source, product_id, price_date, cents, count(*) OVER w AS window_rows,
       median(cents::DOUBLE) OVER w AS median_cents, cents / median_cents AS ratio
FROM daily_prices
WINDOW w AS (PARTITION BY source, product_id ORDER BY price_date
             RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 14 DAYS FOLLOWING)
QUALIFY window_rows >= 5 AND (cents >= 4 * median_cents OR cents <= median_cents / 4)

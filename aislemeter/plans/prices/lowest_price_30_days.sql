SELECT source, product_id, price_date, cents, count(*) OVER w AS prior_days, min(cents) OVER w AS prior_low_cents,
       avg(cents) OVER w AS prior_mean_cents, coalesce(cents < prior_low_cents, false) AS is_new_low
FROM daily_prices
WINDOW w AS (PARTITION BY source, product_id ORDER BY price_date
             RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)

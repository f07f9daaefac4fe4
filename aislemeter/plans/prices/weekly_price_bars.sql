WITH weeks AS (
    SELECT *, date_trunc('week', price_date)::DATE AS week_start,
           count(*) OVER (PARTITION BY source, product_id, date_trunc('week', price_date), cents) AS frequency
    FROM daily_prices
)
SELECT source, product_id, week_start, count(*) AS days_seen,
       first(cents ORDER BY price_date) AS open_cents, last(cents ORDER BY price_date) AS close_cents,
       min(cents) AS low_cents, max(cents) AS high_cents, avg(cents) AS mean_cents,
       last(cents ORDER BY frequency, cents) AS usual_cents
FROM weeks
GROUP BY source, product_id, week_start

SELECT source, product_id, price_date, category, cents,
       lag(price_date) OVER w AS previous_date, lag(cents) OVER w AS previous_cents, cents / previous_cents AS ratio
FROM daily_prices
WINDOW w AS (PARTITION BY source, product_id ORDER BY price_date)
QUALIFY cents <> previous_cents

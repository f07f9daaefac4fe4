SELECT source, product_id, price_date, weight_unit, weight_value, cents, lag(price_date) OVER w AS previous_date,
       lag(weight_value) OVER w AS previous_weight, lag(cents) OVER w AS previous_cents,
       (cents / weight_value) / (previous_cents / previous_weight) AS unit_price_ratio
FROM weighed_prices
WINDOW w AS (PARTITION BY source, product_id ORDER BY price_date)
QUALIFY weight_unit = lag(weight_unit) OVER w AND weight_value < previous_weight AND cents >= previous_cents

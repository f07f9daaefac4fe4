WITH moves AS (
    SELECT *, CASE WHEN cents > previous_cents THEN 'up' ELSE 'down' END AS direction,
           cents * 1000000000000000000000000::HUGEINT // previous_cents * sign(cents - previous_cents) AS steepness
    FROM price_changes
)
SELECT source, price_date, direction,
       (row_number() OVER (PARTITION BY source, price_date, direction
                           ORDER BY steepness DESC, product_id))::INT AS place,
       product_id, previous_cents, cents, ratio
FROM moves
QUALIFY place <= 10

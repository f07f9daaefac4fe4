WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY source, product_id ORDER BY price_date)
              - row_number() OVER (PARTITION BY source, product_id, cents, product_name ORDER BY price_date) AS island
    FROM daily_prices
), stretches AS (
    SELECT source, product_id, cents, product_name, island, min(price_date) AS valid_from, count(*) AS days_seen
    FROM islands
    GROUP BY ALL
)
SELECT source, product_id, valid_from, lead(valid_from) OVER w AS valid_to, valid_to IS NULL AS is_current,
       (row_number() OVER w)::INT AS version_no, cents, product_name, days_seen
FROM stretches
WINDOW w AS (PARTITION BY source, product_id ORDER BY valid_from)

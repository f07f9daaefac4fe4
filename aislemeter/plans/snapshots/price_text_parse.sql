WITH texts AS (
    SELECT price_per_unit AS price_text FROM shop_a_rows
    UNION ALL
    SELECT product_price FROM shop_b_rows
), amounts AS (
    SELECT price_text, count(*) AS row_count,
           regexp_replace(split_part(replace(price_text, '€', ''), '/', 1),
                          '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS amount
    FROM texts
    WHERE price_text IS NOT NULL
    GROUP BY price_text
), numbers AS (
    SELECT *, CASE WHEN contains(amount, ',') THEN replace(replace(amount, '.', ''), ',', '.') ELSE amount END AS number
    FROM amounts
)
SELECT price_text, row_count,
       CASE WHEN regexp_full_match(number, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(number AS DOUBLE)) THEN try_cast(number AS DOUBLE) END AS price
FROM numbers

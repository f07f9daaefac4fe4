WITH relatives AS (
    SELECT lower(regexp_replace(brand, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS brand, product_id,
           unit_price / median_unit_price AS relative_price
    FROM weighed_prices
    WHERE source = 'shop_a'
)
SELECT brand, count(DISTINCT product_id) AS product_count, count(*) AS row_count, geomean(relative_price) AS price_level
FROM relatives
WHERE brand <> ''
GROUP BY brand

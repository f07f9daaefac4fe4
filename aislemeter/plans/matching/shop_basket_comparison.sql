WITH baskets (price_date, left_source, right_source, l, r) AS (
    SELECT price_date, 'shop_a', 'shop_b', a_cents, b_cents FROM cross_shop_price_gaps
    UNION ALL SELECT price_date, 'shop_a', 'shop_c', a_cents, c_cents FROM cross_shop_price_gaps
    UNION ALL SELECT price_date, 'shop_b', 'shop_c', b_cents, c_cents FROM cross_shop_price_gaps
)
SELECT price_date, left_source, right_source, count(*) AS basket_size,
       sum(l)::BIGINT AS left_cents, sum(r)::BIGINT AS right_cents,
       count(*) FILTER (l < r) AS left_cheaper, count(*) FILTER (r < l) AS right_cheaper, geomean(r / l) AS price_level
FROM baskets
WHERE l IS NOT NULL AND r IS NOT NULL
GROUP BY price_date, left_source, right_source

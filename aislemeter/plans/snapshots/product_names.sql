SELECT product_name, count(*) AS row_count
FROM (
    SELECT product_name FROM shop_a_rows
    UNION ALL SELECT product_name FROM shop_b_rows
    UNION ALL SELECT product_name FROM shop_c_rows
)
WHERE product_name IS NOT NULL
GROUP BY product_name

WITH cells AS (
    UNPIVOT (
        SELECT 'shop_a' AS shop, loaded_at::DATE AS load_date, COLUMNS(* EXCLUDE (loaded_at, price)) IS NULL,
               coalesce(isnan(price), true) AS price
        FROM shop_a_rows
        UNION ALL BY NAME
        SELECT 'shop_b' AS shop, loaded_at::DATE AS load_date, COLUMNS(* EXCLUDE (loaded_at)) IS NULL
        FROM shop_b_rows
        UNION ALL BY NAME
        SELECT 'shop_c' AS shop, loaded_at::DATE AS load_date, COLUMNS(* EXCLUDE (loaded_at, product_price)) IS NULL,
               coalesce(isnan(product_price), true) AS product_price
        FROM shop_c_rows
    )
    ON COLUMNS(* EXCLUDE (shop, load_date)) INTO NAME column_name VALUE is_missing
)
SELECT shop AS source, load_date, column_name, count(*) AS row_count, count(*) FILTER (is_missing) AS null_count,
       null_count / row_count AS null_share
FROM cells
GROUP BY shop, load_date, column_name

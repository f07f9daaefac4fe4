-- Every loaded row with its date, shelf price and problem, and the columns that only some shops have.
WITH stacked AS (
    SELECT 'shop_a' AS source, category, product_id, product_name, loaded_at, price AS stated_price,
           tracking_date AS stamp, strftime(try_strptime(tracking_date, '%Y-%m-%d'), '%Y-%m-%d') AS restamped,
           try_strptime(tracking_date, '%Y-%m-%d') AS stamped_at,
           brand, price_per_unit, string_split(category_path, '/') AS levels
    FROM shop_a_rows
    UNION ALL BY NAME
    SELECT 'shop_b' AS source, category, product_id, product_name, loaded_at, t.price AS stated_price,
           run_stamp AS stamp, strftime(try_strptime(run_stamp, '%Y%m%d_%H%M%S'), '%Y%m%d_%H%M%S') AS restamped,
           try_strptime(run_stamp, '%Y%m%d_%H%M%S') AS stamped_at
    FROM shop_b_rows
    LEFT JOIN price_text_parse t ON t.price_text = product_price
    UNION ALL BY NAME
    SELECT 'shop_c' AS source, category, product_id, product_name, loaded_at, product_price AS stated_price,
           run_stamp AS stamp, strftime(try_strptime(run_stamp, '%Y%m%d'), '%Y%m%d') AS restamped,
           try_strptime(run_stamp, '%Y%m%d') AS stamped_at,
           product_promotions AS promotion, [product_category, product_category2, product_category3] AS levels
    FROM shop_c_rows
), typed AS (
    SELECT * EXCLUDE (stamp, restamped, stamped_at, stated_price),
           CASE WHEN stamp = restamped AND year(stamped_at) > 0 THEN stamped_at::DATE END AS price_date,
           CASE WHEN isfinite(stated_price) THEN stated_price END AS price
    FROM stacked
)
SELECT *,
       CASE WHEN product_id IS NULL OR product_id = '' THEN 'no_id'
            WHEN price_date IS NULL THEN 'no_date'
            WHEN price IS NULL THEN 'no_price'
            WHEN price < 0.01 OR price > 1e9 THEN 'price_range' END AS problem
FROM typed

WITH RECURSIVE links (a, b) AS (
    SELECT [left_source, left_product_id], [right_source, right_product_id] FROM similar_name_pairs
    UNION ALL
    SELECT [right_source, right_product_id], [left_source, left_product_id] FROM similar_name_pairs
), reached (product, member) AS (
    SELECT [source, product_id], [source, product_id] FROM product_name_keys
    UNION
    SELECT product, b FROM reached JOIN links ON a = member
)
SELECT product[1] AS source, product[2] AS product_id, min(member)[1] AS family_source,
       min(member)[2] AS family_product_id, count(*) AS family_size, count(DISTINCT member[1])::INT AS shop_count
FROM reached
GROUP BY product

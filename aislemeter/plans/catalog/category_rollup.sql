WITH levelled AS (
    SELECT source, product_id, price, levels, unnest([0, 1, 2, 3]) AS depth
    FROM checked_rows
    WHERE problem IS NULL AND source <> 'shop_b'
)
SELECT source, depth,
       CASE WHEN depth < 1 THEN '(all)' WHEN levels[1] <> '' THEN levels[1] ELSE '(none)' END AS level1,
       CASE WHEN depth < 2 THEN '(all)' WHEN levels[2] <> '' THEN levels[2] ELSE '(none)' END AS level2,
       CASE WHEN depth < 3 THEN '(all)' WHEN levels[3] <> '' THEN levels[3] ELSE '(none)' END AS level3,
       count(*) AS row_count, count(DISTINCT product_id) AS product_count,
       min(price) AS min_price, avg(price) AS mean_price, max(price) AS max_price
FROM levelled
GROUP BY ALL

WITH goods AS (
    SELECT *, count(*) OVER (PARTITION BY source, category) AS good_count
    FROM (
        SELECT DISTINCT source, category, name_key
        FROM observations
        JOIN product_name_keys USING (source, product_id)
        WHERE problem IS NULL
    )
), shared AS (
    SELECT a.source, a.category, b.source AS other_source, a.good_count, b.category AS other_category,
           count(*) AS shared_goods, count(*) / (a.good_count + b.good_count - count(*)) AS overlap
    FROM goods a
    JOIN goods b ON a.name_key = b.name_key AND a.source <> b.source
    GROUP BY a.source, a.category, b.source, b.category, a.good_count, b.good_count
)
SELECT *
FROM shared
QUALIFY row_number() OVER (PARTITION BY source, category, other_source ORDER BY shared_goods DESC, other_category) = 1

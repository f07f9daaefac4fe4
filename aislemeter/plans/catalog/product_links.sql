WITH links AS (
    SELECT 'shop_a' AS source, product_id, product_link AS link, loaded_at FROM shop_a_rows
    UNION ALL
    SELECT 'shop_b', product_id, product_url, loaded_at FROM shop_b_rows
    UNION ALL
    SELECT 'shop_c', product_id, urls ->> '$.productUrl', loaded_at
    FROM (SELECT *, try_cast(product_urls AS JSON) AS urls FROM shop_c_rows)
    WHERE json_type(urls, '$.productUrl') = 'VARCHAR'
), addresses AS (
    SELECT source, product_id,
           CASE WHEN starts_with(link, '/') THEN concat(array_to_string(string_split(base_url, '/')[1:3], '/'), link)
                ELSE link END AS url,
           max(loaded_at) AS last_loaded_at
    FROM links
    LEFT JOIN shops USING (source)
    WHERE product_id <> '' AND link <> ''
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY source, product_id ORDER BY last_loaded_at DESC, url) = 1 AS is_current
FROM addresses

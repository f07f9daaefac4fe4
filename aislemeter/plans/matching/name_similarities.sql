-- Every ordered pair of different products that share a token, by brute force.
WITH tokens AS (
    SELECT source, product_id, len(string_split(name_key, ' ')) AS size, unnest(string_split(name_key, ' ')) AS token
    FROM product_name_keys
)
SELECT a.source AS left_source, a.product_id AS left_product_id,
       b.source AS right_source, b.product_id AS right_product_id,
       count(*)::INT AS shared_tokens, a.size + b.size - count(*) AS all_tokens
FROM tokens a
JOIN tokens b ON a.token = b.token AND (a.source <> b.source OR a.product_id <> b.product_id)
GROUP BY a.source, a.product_id, b.source, b.product_id, a.size, b.size

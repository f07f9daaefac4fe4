-- strip_accents decomposes letters and drops their combining marks.
WITH products AS (
    SELECT source, product_id, arg_max(product_name, price_date) FILTER (product_name IS NOT NULL) AS product_name,
           min(price_date) AS first_date, max(price_date) AS last_date
    FROM daily_prices
    GROUP BY source, product_id
), tokenised AS (
    SELECT *, list_distinct(regexp_extract_all(lower(strip_accents(product_name)), '[a-z]+|[0-9]+')) AS tokens
    FROM products
)
SELECT source, product_id, product_name, array_to_string(list_sort(tokens), ' ') AS name_key, first_date, last_date
FROM tokenised
WHERE len(tokens) > 0

WITH loads AS (
    SELECT source, category, price_date, loaded_at, count(*) AS n
    FROM observations
    WHERE price_date IS NOT NULL
    GROUP BY ALL
)
SELECT source, category, price_date, max(loaded_at) AS loaded_at, count(*) AS load_count,
       arg_max(n, loaded_at) AS stored_rows, (sum(n) - arg_max(n, loaded_at))::BIGINT AS replaced_rows
FROM loads
GROUP BY source, category, price_date

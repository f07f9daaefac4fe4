WITH category_loads AS (
    SELECT source, category, date_trunc('millisecond', loaded_at) AS loaded_at FROM shop_a_rows
    UNION SELECT source, category, date_trunc('millisecond', loaded_at) FROM shop_b_rows
    UNION SELECT source, category, date_trunc('millisecond', loaded_at) FROM shop_c_rows
)
SELECT source, category, loaded_at AS silent_since,
       lead(loaded_at) OVER (PARTITION BY source, category ORDER BY loaded_at) AS resumed_at
FROM category_loads
QUALIFY coalesce(resumed_at, max(loaded_at) OVER ()) > loaded_at + INTERVAL 36 HOURS

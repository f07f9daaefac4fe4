WITH sizes AS (
    SELECT source, category, arg_max(page_size, category_id) AS page_size
    FROM crawl_categories
    WHERE page_size > 0
    GROUP BY ALL
), ranked AS (
    SELECT source, product_id, price_date, category, cents, coalesce(page_size, 216) AS per_page,
           row_number() OVER (PARTITION BY source, category, price_date ORDER BY cents, product_id) AS position
    FROM daily_prices
    LEFT JOIN sizes USING (source, category)
)
SELECT * EXCLUDE (per_page), ceil(position / per_page)::BIGINT AS page_no, (page_no - 1) * per_page AS start_offset
FROM ranked

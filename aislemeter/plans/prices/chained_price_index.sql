WITH panel AS (
    SELECT source, c.category, product_id, price_date, cents,
           dense_rank() OVER (PARTITION BY source, c.category ORDER BY price_date) AS day_no
    FROM daily_prices
    JOIN latest_categories c USING (source, product_id)
), links AS (
    SELECT today.source, today.category, today.price_date, count(earlier.cents) AS matched_products,
           coalesce(geomean(today.cents / earlier.cents), 1) AS link_ratio
    FROM panel today
    LEFT JOIN panel earlier
           ON earlier.source = today.source AND earlier.product_id = today.product_id
          AND earlier.day_no = today.day_no - 1
    GROUP BY today.source, today.category, today.price_date
)
SELECT *, 100 * product(link_ratio) OVER (PARTITION BY source, category ORDER BY price_date) AS price_index
FROM links

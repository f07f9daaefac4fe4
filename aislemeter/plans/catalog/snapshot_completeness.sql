WITH expected AS (
    SELECT source, category,
           unnest((SELECT list(DISTINCT price_date) FROM observations WHERE price_date IS NOT NULL)) AS price_date
    FROM (SELECT DISTINCT source, category FROM crawl_categories)
), counted AS (
    SELECT source, category, price_date, count(loaded_at) AS row_count
    FROM expected
    LEFT JOIN observations USING (source, category, price_date)
    GROUP BY ALL
), compared AS (
    SELECT *, median(nullif(row_count, 0)::DOUBLE) OVER (
                  PARTITION BY source, category ORDER BY price_date
                  RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING) AS usual_rows
    FROM counted
)
SELECT *,
       CASE WHEN row_count = 0 THEN 'missing' WHEN row_count < usual_rows / 2 THEN 'low'
            WHEN row_count > 1.5 * usual_rows THEN 'high' ELSE 'ok' END AS status
FROM compared

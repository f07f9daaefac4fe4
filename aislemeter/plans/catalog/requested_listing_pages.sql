WITH requests AS (
    SELECT DISTINCT source, category, (page_no::BIGINT - 1) * page_size AS start_offset, page_size
    FROM listing_pages
    WHERE page_no > 0 AND page_size > 0
), latest AS (
    SELECT source, category, price_date, position, product_id, cents
    FROM cheapest_first_pages
    QUALIFY price_date = max(price_date) OVER (PARTITION BY source, category)
)
SELECT source, category, start_offset, page_size, price_date, position, product_id, cents
FROM requests
JOIN latest USING (source, category)
WHERE position > start_offset AND position <= start_offset + page_size

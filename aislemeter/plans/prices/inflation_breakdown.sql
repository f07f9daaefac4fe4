WITH pairs AS (
    SELECT source, product_id, date_trunc('week', price_date)::DATE AS week_start,
           promotion IS NOT NULL OR lag(promotion) OVER w IS NOT NULL AS is_promotional,
           ln(cents / lag(cents) OVER w) AS repricing, ln(lag(amount) OVER w / amount) AS shrinking,
           ln(unit_price / lag(unit_price) OVER w) AS change
    FROM daily_prices
    JOIN whole_pack_unit_prices USING (source, product_id, price_date, cents)
    WHERE source = 'shop_c' AND amount IS NOT NULL
    WINDOW w AS (PARTITION BY product_id ORDER BY price_date)
    QUALIFY unit = lag(unit) OVER w
)
SELECT category, week_start, count(DISTINCT product_id) AS product_count,
       exp(sum(if(is_promotional, 0, repricing)) / product_count) AS regular_factor,
       exp(sum(if(is_promotional, repricing, 0)) / product_count) AS promotion_factor,
       exp(sum(shrinking) / product_count) AS pack_factor, exp(sum(change) / product_count) AS total_factor
FROM pairs
JOIN latest_categories USING (source, product_id)
GROUP BY category, week_start

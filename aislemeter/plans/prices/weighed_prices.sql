SELECT d.*, weight_value, weight_unit, 10 * cents / weight_value AS unit_price,
       median(unit_price) OVER (PARTITION BY source, category, price_date, weight_unit) AS median_unit_price
FROM daily_prices d
JOIN pack_size_standard USING (product_name)
WHERE weight_value > 0

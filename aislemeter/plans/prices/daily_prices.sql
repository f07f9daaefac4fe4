SELECT source, product_id, price_date, category, product_name, brand, promotion,
       round(price::VARCHAR::DECIMAL(32, 20) * 100)::BIGINT AS cents
FROM observations
WHERE problem IS NULL
QUALIFY row_number() OVER (
    PARTITION BY source, product_id, price_date
    ORDER BY loaded_at DESC, price, category, product_name NULLS LAST, brand NULLS LAST, promotion NULLS LAST) = 1

SELECT source, category, product_id, product_name, price_date, price, brand, promotion, loaded_at, problem
FROM checked_rows

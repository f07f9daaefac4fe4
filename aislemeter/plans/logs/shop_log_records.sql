SELECT *, left(code_file, 6) AS source
FROM log_records
WHERE code_file IN ('shop_a.py', 'shop_b.py', 'shop_c.py')

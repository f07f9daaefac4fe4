SELECT source, product_id, price_date, cents,
       CASE contents_unit WHEN 'g' THEN 'kg' WHEN 'ml' THEN 'l' ELSE contents_unit END AS unit,
       contents / if(contents_unit = 'piece', 1, 1000) AS amount, cents / 100 / amount AS unit_price
FROM daily_prices
LEFT JOIN (SELECT * FROM whole_pack_sizes WHERE contents > 0 AND isfinite(contents)) USING (product_name)

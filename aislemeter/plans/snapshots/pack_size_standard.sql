SELECT product_name,
       p.weight_value * CASE WHEN p.weight_unit IN ('kg', 'l') THEN 1000
                             WHEN p.weight_unit IN ('g', 'ml') THEN 1 END AS weight_value,
       CASE WHEN p.weight_unit IN ('kg', 'g') THEN 'g' WHEN p.weight_unit IN ('l', 'ml') THEN 'ml' END AS weight_unit,
       CASE WHEN p.weight_unit IN ('un', 'par', 'pieces', 'dozen', 'meia dúzia', 'rolos', 'doses')
            THEN p.quantity END AS quantity,
       p.weight_value * CASE p.weight_unit WHEN 'l' THEN 1000 WHEN 'ml' THEN 1 END AS volume_ml,
       row_count
FROM pack_size_parse p
JOIN product_names USING (product_name)

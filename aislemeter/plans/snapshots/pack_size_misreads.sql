WITH compared AS (
    SELECT product_name, row_count, weight_value, weight_unit,
           if(isfinite(contents), contents, NULL) AS contents, contents_unit
    FROM pack_size_standard
    LEFT JOIN (SELECT * FROM whole_pack_sizes WHERE contents_unit <> 'piece') USING (product_name)
)
SELECT *,
       CASE WHEN weight_value IS NULL THEN 'missed' WHEN contents IS NULL THEN 'invented' ELSE 'misread' END AS kind,
       contents / nullif(weight_value, 0) AS price_factor
FROM compared
WHERE weight_value IS DISTINCT FROM contents OR weight_unit IS DISTINCT FROM contents_unit

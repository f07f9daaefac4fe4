WITH checked AS (
    SELECT product_id, ends_with(price_per_unit, '/kg') <> (weight_unit = 'g') AS mismatch,
           abs(t.price - 1000 * r.price / weight_value) AS gap
    FROM checked_rows r
    JOIN price_text_parse t ON t.price_text = r.price_per_unit
    JOIN pack_size_standard USING (product_name)
    WHERE problem IS NULL AND right(price_per_unit, 3) IN ('/kg', '/lt') AND t.price IS NOT NULL AND weight_value > 0
)
SELECT product_id, count(*) AS checked_rows, count(*) FILTER (mismatch) AS unit_mismatch_rows,
       count(*) FILTER (NOT mismatch AND gap <= 0.006) AS agreeing_rows,
       count(*) FILTER (NOT mismatch AND gap > 0.006) AS differing_rows,
       max(gap) FILTER (NOT mismatch AND gap > 0.006) AS worst_gap
FROM checked
GROUP BY product_id

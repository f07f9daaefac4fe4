WITH spells AS (
    SELECT 'shop_c' AS source, product_id, start_date, end_date FROM promotion_spells
    UNION ALL
    SELECT source, product_id, start_date, end_date FROM inferred_promotions
), gaps AS (
    SELECT source, product_id,
           round((start_date - lag(start_date) OVER (PARTITION BY source, product_id ORDER BY start_date)) / 7)::INT
               AS cycle_weeks
    FROM spells
), cycles AS (
    SELECT source, product_id, cycle_weeks
    FROM gaps
    WHERE cycle_weeks > 0
    GROUP BY source, product_id, cycle_weeks
    HAVING count(*) >= 2
    QUALIFY row_number() OVER (PARTITION BY source, product_id ORDER BY count(*) DESC, cycle_weeks) = 1
), weeks AS (
    SELECT source, product_id, date_trunc('week', day)::DATE AS week_start, count(*)::INT AS promoted_days,
           cycle_weeks, name_key
    FROM (SELECT source, product_id, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS day FROM spells)
    LEFT JOIN cycles USING (source, product_id)
    LEFT JOIN product_name_keys USING (source, product_id)
    GROUP BY ALL
)
SELECT *, (
    SELECT coalesce(list(DISTINCT other.source ORDER BY other.source), [])
    FROM weeks AS other
    WHERE other.name_key = weeks.name_key AND other.week_start = weeks.week_start AND other.source <> weeks.source
) AS other_sources
FROM weeks

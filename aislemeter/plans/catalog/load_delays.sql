SELECT source, (loaded_at::DATE - price_date)::INT AS delay_days, count(*) AS row_count,
       sum(count(*)) OVER (PARTITION BY source ORDER BY delay_days)
       / sum(count(*)) OVER (PARTITION BY source) AS share_loaded
FROM observations
WHERE price_date IS NOT NULL
GROUP BY source, delay_days

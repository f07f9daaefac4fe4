WITH parts AS (
    SELECT *, regexp_extract(file_path, '^data/raw/(shop_[abc])/([0-9]{8})/([^/]+)\.csv$', ['shop', 'day', 'name']) AS p
    FROM snapshot_files
), dated AS (
    SELECT *, CASE WHEN p.day >= '0001' THEN try_strptime(p.day, '%Y%m%d')::DATE END AS snapshot_date
    FROM parts
)
SELECT file_id,
       CASE WHEN snapshot_date IS NOT NULL THEN p.shop END AS source,
       snapshot_date,
       CASE WHEN snapshot_date IS NULL THEN NULL
            WHEN p.shop = 'shop_c' AND ends_with(p.name, '_' || p.day) THEN left(p.name, length(p.name) - 9)
            ELSE p.name END AS category,
       CASE WHEN snapshot_date IS NULL THEN 'ignored'
            WHEN row_number() OVER (PARTITION BY file_path ORDER BY written_at DESC, file_id DESC) = 1 THEN 'current'
            ELSE 'superseded' END AS status
FROM dated

WITH RECURSIVE successors AS (
    SELECT p.source, p.product_id, first(s.product_id ORDER BY s.first_date, s.product_id) AS successor_id
    FROM product_name_keys p
    LEFT JOIN product_name_keys s
           ON s.source = p.source AND s.name_key = p.name_key AND s.first_date - p.last_date BETWEEN 1 AND 14
    GROUP BY p.source, p.product_id
), walk AS (
    SELECT source, product_id, successor_id, product_id AS reached_id, 0 AS steps FROM successors
    UNION ALL
    SELECT w.source, w.product_id, w.successor_id, s.successor_id, steps + 1
    FROM walk w
    JOIN successors s ON s.source = w.source AND s.product_id = w.reached_id AND s.successor_id IS NOT NULL
)
SELECT source, product_id, successor_id, arg_max(reached_id, steps) AS current_id, max(steps) AS hops
FROM walk
GROUP BY ALL

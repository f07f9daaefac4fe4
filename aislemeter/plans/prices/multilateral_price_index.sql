WITH panel AS (
    SELECT source, category, product_id, week_start, mean_cents
    FROM weekly_price_bars
    JOIN latest_categories USING (source, product_id)
), bilateral AS (
    SELECT source, category, a.week_start AS from_week, b.week_start AS to_week,
           geomean(b.mean_cents / a.mean_cents) AS ratio,
           min(a.week_start) OVER (PARTITION BY source, category) AS first_week
    FROM panel a
    JOIN panel b USING (source, category, product_id)
    GROUP BY source, category, a.week_start, b.week_start
), bridged AS (
    SELECT source, category, onward.to_week AS week_start, opening.ratio * onward.ratio AS ratio
    FROM bilateral opening
    JOIN bilateral onward USING (source, category)
    WHERE opening.from_week = opening.first_week AND onward.from_week = opening.to_week
)
SELECT source, category, week_start, count(ratio) AS bridge_weeks, 100 * geomean(ratio) AS price_index
FROM (SELECT DISTINCT source, category, week_start FROM panel)
LEFT JOIN bridged USING (source, category, week_start)
GROUP BY source, category, week_start

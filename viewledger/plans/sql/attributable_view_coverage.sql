WITH
totals AS (
    SELECT channel_id, month, coalesce(sum(views), 0)::BIGINT AS total_views
    FROM dates WHERE date IS NOT NULL GROUP BY ALL
),
attributed AS (
    SELECT channel_id, month, sum(views) AS views, count(DISTINCT upper(geography)) FILTER (views > 0) AS reached
    FROM countries WHERE geography NOT IN ('', 'Unknown') GROUP BY channel_id, month
)
SELECT
    totals.*,
    coalesce(views, 0)::BIGINT AS attributed_views,
    coalesce(reached, 0) AS countries,
    if(total_views > 0, attributed_views / total_views, NULL) AS coverage
FROM totals LEFT JOIN attributed USING (channel_id, month)

WITH
sources AS (
    SELECT channel_id, month, traffic_source, coalesce(sum(views), 0)::BIGINT AS views
    FROM traffic WHERE date IS NOT NULL AND traffic_source IS NOT NULL GROUP BY ALL
),
earlier_sources AS (
    SELECT channel_id, (month + INTERVAL 1 MONTH)::DATE AS month, traffic_source, views AS earlier_views FROM sources
),
totals AS (SELECT channel_id, month, sum(views) AS total FROM sources GROUP BY ALL),
earlier_totals AS (SELECT channel_id, month, sum(earlier_views) AS earlier_total FROM earlier_sources GROUP BY ALL)
SELECT
    channel_id,
    month,
    traffic_source,
    coalesce(views, 0) AS views,
    if(total > 0, coalesce(views, 0) / total, NULL) AS share,
    if(earlier_total > 0, coalesce(earlier_views, 0) / earlier_total, NULL) AS previous_share
FROM sources
FULL JOIN earlier_sources USING (channel_id, month, traffic_source)
JOIN totals USING (channel_id, month)
LEFT JOIN earlier_totals USING (channel_id, month)

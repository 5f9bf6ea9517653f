SELECT
    *,
    percent_rank() OVER (PARTITION BY metric ORDER BY value) AS percentile,
    median(value) OVER (PARTITION BY metric) AS network_median
FROM (
    SELECT 'views' AS metric, channel_id, sum(views)::DOUBLE AS value FROM channel_days GROUP BY ALL
    UNION ALL
    SELECT 'subscribed_share', channel_id, coalesce(sum(views) FILTER (subscribed), 0) / sum(views)
    FROM subscriptions WHERE date IS NOT NULL AND subscription_status IS NOT NULL GROUP BY ALL HAVING sum(views) > 0
    UNION ALL
    SELECT 'external_share', channel_id, coalesce(sum(views) FILTER (traffic_source = 'External'), 0) / sum(views)
    FROM traffic WHERE date IS NOT NULL AND traffic_source IS NOT NULL GROUP BY ALL HAVING sum(views) > 0
)

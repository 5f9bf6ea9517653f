SELECT
    channel_id,
    month,
    traffic_source,
    sum(coalesce(marked.views, 0))::BIGINT AS views,
    sum(coalesce(marked.views, 0)) FILTER (NOT is_new)::BIGINT AS previous_views,
    bool_or(bool_or(is_new)) OVER (PARTITION BY channel_id, month) AS refreshed
FROM (SELECT *, exported_at > max(exported_at) OVER () - INTERVAL 28 DAY AS is_new FROM traffic) marked
WHERE date IS NOT NULL AND traffic_source IS NOT NULL
GROUP BY channel_id, month, traffic_source

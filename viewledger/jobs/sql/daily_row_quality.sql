SELECT
    table_name,
    channel_id,
    count(*) AS row_count,
    count(*) - count(date) AS undated,
    count(*) - count(label) AS null_labels,
    count(*) - count(views) AS null_views,
    count(*) FILTER (views < 0) AS negative_views,
    count(*) - count(DISTINCT whole_row) AS repeats
FROM (
    SELECT 'content_daily', channel_id, date, video_id, views, content::VARCHAR FROM content
    UNION ALL SELECT 'traffic_daily', channel_id, date, traffic_source, views, traffic::VARCHAR FROM traffic
    UNION ALL SELECT 'geography_daily', channel_id, date, geography, views, countries::VARCHAR FROM countries
    UNION ALL
    SELECT 'subscription_daily', channel_id, date, subscription_status, views, subscriptions::VARCHAR FROM subscriptions
    UNION ALL SELECT 'channel_daily', channel_id, date, '', views, dates::VARCHAR FROM dates
) AS delivered (table_name, channel_id, date, label, views, whole_row)
GROUP BY ALL

SELECT table_name, position, row_count, key_count, coalesce(views, 0)::BIGINT AS total_views
FROM (
    SELECT 'content', 1, count(*), count(DISTINCT video_id), sum(views) FROM content
    UNION ALL SELECT 'dates', 2, count(*), count(DISTINCT date), sum(views) FROM dates WHERE date IS NOT NULL
    UNION ALL SELECT 'geography', 3, count(*), count(DISTINCT geography), sum(views) FROM countries
    UNION ALL SELECT 'subscriptions', 4, count(*), count(DISTINCT subscription_status), sum(views) FROM subscriptions
    UNION ALL SELECT 'traffic', 5, count(*), count(DISTINCT traffic_source), sum(views) FROM traffic
) AS sizes (table_name, position, row_count, key_count, views)

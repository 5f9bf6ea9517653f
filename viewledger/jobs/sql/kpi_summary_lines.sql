SELECT *, kpi || ': ' || coalesce(regexp_replace(printf('%.4f', value), '\.?0+$', ''), 'n/a') AS line
FROM (
    SELECT 'total_videos', 1, count(DISTINCT video_id)::DOUBLE FROM content
    UNION ALL SELECT 'total_views', 2, coalesce(sum(views), 0) FROM content
    UNION ALL SELECT 'total_likes', 3, coalesce(sum(likes), 0) FROM content
    UNION ALL SELECT 'avg_view_duration_sec', 4, avg(duration) FROM content
    UNION ALL SELECT 'subs_total_gain', 5, coalesce(sum(gain), 0) FROM dates WHERE date IS NOT NULL
    UNION ALL
    SELECT 'subscribed_view_share', 6, coalesce(sum(views) FILTER (subscribed), 0) / nullif(sum(views), 0)
    FROM subscriptions WHERE subscription_status IS NOT NULL
) AS kpis (kpi, position, value)

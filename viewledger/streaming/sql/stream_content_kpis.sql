SELECT
    channel_id,
    count(*) AS rows_kept,
    count(DISTINCT video_id) AS total_videos,
    coalesce(sum(views_from_playlist), 0)::BIGINT AS total_views,
    coalesce(sum(likes), 0)::BIGINT AS total_likes,
    avg(duration) AS avg_view_duration_sec
FROM (SELECT DISTINCT * FROM content_daily)
GROUP BY channel_id

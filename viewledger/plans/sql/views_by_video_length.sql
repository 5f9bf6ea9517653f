SELECT
    channel_id,
    seconds // 600 * 10 AS band_minutes,
    count(*) AS videos,
    sum(video_views)::BIGINT AS views,
    median(video_views::DOUBLE) AS median_views
FROM (
    SELECT channel_id, video_id, max(duration) AS seconds, coalesce(sum(views), 0) AS video_views
    FROM content WHERE video_id IS NOT NULL GROUP BY ALL
)
WHERE seconds >= 0
GROUP BY ALL

SELECT
    channel_id, video_id, date, title, views, exported_at,
    min(exported_at) OVER (PARTITION BY channel_id, video_id, date) AS first_exported_at
FROM content
WHERE video_id IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY channel_id, video_id, date ORDER BY exported_at DESC, views DESC NULLS LAST, title DESC NULLS LAST
) = 1

WITH ages AS (
    SELECT
        channel_id,
        (date - published)::INT AS age_days,
        count(DISTINCT video_id) AS videos,
        sum(content.views)::BIGINT AS views,
        sum(content.views) / count(DISTINCT video_id) AS views_per_video
    FROM content
    WHERE video_id IS NOT NULL AND content.views IS NOT NULL AND date >= published
    GROUP BY ALL
)
SELECT ages.*, ages.views_per_video / launch.views_per_video AS relative_to_launch
FROM ages LEFT JOIN (FROM ages WHERE age_days = 0 AND views > 0) launch USING (channel_id)

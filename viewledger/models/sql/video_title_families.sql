WITH RECURSIVE
videos AS (
    SELECT channel_id, video_id, coalesce(sum(views), 0) AS views FROM content WHERE video_id IS NOT NULL GROUP BY ALL
),
namings AS (SELECT DISTINCT channel_id, video_id, title FROM content WHERE video_id IS NOT NULL AND title != ''),
reached (channel_id, video_id, origin) AS (
    SELECT channel_id, video_id, video_id FROM videos
    UNION
    SELECT channel_id, namesake.video_id, origin
    FROM reached JOIN namings USING (channel_id, video_id) JOIN namings namesake USING (channel_id, title)
    WHERE origin < namesake.video_id
)
SELECT channel_id, video_id, family_id, count(*) OVER kin AS family_size, sum(views) OVER kin::BIGINT AS family_views
FROM videos JOIN (SELECT channel_id, video_id, min(origin) AS family_id FROM reached GROUP BY ALL)
    USING (channel_id, video_id)
WINDOW kin AS (PARTITION BY channel_id, family_id)

WITH
exports AS (
    SELECT channel_id, video_id, exported_at, max(title) AS title
    FROM content WHERE video_id IS NOT NULL AND content.title IS NOT NULL GROUP BY ALL
),
islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY channel_id, video_id ORDER BY exported_at)
            - row_number() OVER (PARTITION BY channel_id, video_id, title ORDER BY exported_at) AS island
    FROM exports
),
runs AS (
    SELECT channel_id, video_id, title, island, min(exported_at) AS valid_from, count(*) AS exports
    FROM islands GROUP BY ALL
)
SELECT
    channel_id, video_id, row_number() OVER by_time::INT AS version, title, valid_from,
    lead(valid_from) OVER by_time AS valid_to, runs.exports
FROM runs
WINDOW by_time AS (PARTITION BY channel_id, video_id ORDER BY valid_from)

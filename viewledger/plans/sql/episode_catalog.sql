WITH
videos AS (
    SELECT
        channel_id,
        video_id,
        last(title ORDER BY exported_at, title) FILTER (title IS NOT NULL) AS title,
        last(published ORDER BY exported_at, published) FILTER (published IS NOT NULL) AS published,
        last(duration ORDER BY exported_at, duration) FILTER (duration IS NOT NULL) AS duration
    FROM content WHERE video_id IS NOT NULL GROUP BY channel_id, video_id
),
subjects AS (
    SELECT
        *,
        if(contains(title, ':'), regexp_replace(title, '^[^:]*:[\s\v\x85\pZ]*|[\s\v\x85\pZ]+$', '', 'g'), title)
            AS subject
    FROM videos
)
SELECT
    channel_id,
    video_id,
    title,
    list_reduce(
        [if(part = 'Ai', 'AI', part) FOR part IN regexp_extract_all(subject, '[\pL\pN_]+|[^\pL\pN_]+')],
        lambda so_far, part: so_far || part, ''
    ) AS short_title,
    published,
    duration
FROM subjects

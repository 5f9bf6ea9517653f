WITH words AS (
    SELECT
        channel_id,
        video_id,
        views,
        unnest(list_distinct(
            [lower(word) FOR word IN regexp_extract_all(regexp_replace(title, '^[^:]*:', ''), '[\pL\p{Nd}]+')]
        )) AS word
    FROM content
    WHERE video_id IS NOT NULL AND views IS NOT NULL
)
SELECT
    word,
    sum(words.views)::BIGINT AS views,
    count(DISTINCT (channel_id, video_id)) AS videos,
    count(DISTINCT channel_id) AS channels,
    sum(words.views) / videos AS views_per_video
FROM words
GROUP BY word

SELECT
    channel_id,
    row_number() OVER bars::INT AS rank,
    title,
    list_reduce(
        [if(part = 'Ai', 'AI', part) FOR part IN regexp_extract_all(title, '[\pL\pN_]+|[^\pL\pN_]+')],
        lambda so_far, part: so_far || part, ''
    ) AS label,
    views,
    if(views >= 1000, format('{:,}', views), views::VARCHAR) AS value_label,
    lower(title) = lower(first(title) OVER bars) AS is_leader
FROM (SELECT channel_id, title, sum(views)::BIGINT AS views FROM content GROUP BY ALL)
WHERE title IS NOT NULL AND views IS NOT NULL
WINDOW bars AS (PARTITION BY channel_id ORDER BY views DESC, title)
QUALIFY rank <= 10

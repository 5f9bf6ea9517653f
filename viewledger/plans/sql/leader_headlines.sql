WITH
bars AS (
    SELECT channel_id, 'episode' AS insight, title AS label, sum(views) AS views FROM content GROUP BY ALL
    UNION ALL SELECT channel_id, 'traffic', traffic_source, coalesce(sum(views), 0) FROM traffic GROUP BY ALL
    UNION ALL SELECT channel_id, 'country', geography, coalesce(sum(views), 0) FROM countries GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY channel_id, insight ORDER BY views DESC, label) AS rank
    FROM bars WHERE label IS NOT NULL AND views IS NOT NULL
),
leaders AS (
    SELECT
        channel_id,
        insight,
        arg_min(label, rank) AS leader,
        round_even(max(views) / coalesce(nullif(sum(views), 0), 1) * 100, 0)::BIGINT AS percentage,
        if(contains(leader, ':'), regexp_replace(leader, '^[^:]*:[\s\v\x85\pZ]*|[\s\v\x85\pZ]+$', '', 'g'), leader)
            AS subject
    FROM ranked WHERE insight != 'country' OR rank <= 10 GROUP BY channel_id, insight
)
SELECT
    channel_id,
    insight,
    CASE insight
        WHEN 'episode' THEN list_reduce(
            [if(part = 'Ai', 'AI', part) FOR part IN regexp_extract_all(subject, '[\pL\pN_]+|[^\pL\pN_]+')],
            lambda so_far, part: so_far || part, ''
        ) || ' leads playlist-sourced views'
        WHEN 'traffic'
            THEN format('{} traffic drives {}% of {} views', leader, percentage, coalesce(channel_name, 'all'))
        ELSE format('{} accounts for {}% of attributable views', coalesce(country_name, leader), percentage)
    END AS headline
FROM leaders LEFT JOIN channels USING (channel_id) LEFT JOIN country_names ON code = upper(leader)

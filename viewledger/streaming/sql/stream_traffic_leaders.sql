SELECT
    channel_id,
    first(traffic_source ORDER BY views DESC, traffic_source) AS leader,
    max(views) AS leader_views,
    count(*) AS sources,
    sum(views)::BIGINT AS total_views,
    leader_views / coalesce(nullif(total_views, 0), 1) AS share
FROM (SELECT channel_id, traffic_source, coalesce(sum(views), 0)::BIGINT AS views FROM traffic GROUP BY ALL)
WHERE traffic_source IS NOT NULL
GROUP BY channel_id

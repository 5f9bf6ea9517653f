SELECT
    channel_id,
    traffic_source AS leader,
    views AS leader_views,
    lead(traffic_source) OVER bars AS runner_up,
    lead(views) OVER bars AS runner_up_views,
    if(runner_up_views > 0, leader_views / runner_up_views, NULL) AS ratio,
    leader_views > 0 AND leader_views > 2 * coalesce(runner_up_views, 0) AS more_than_double
FROM (SELECT channel_id, traffic_source, coalesce(sum(views), 0)::BIGINT AS views FROM traffic GROUP BY ALL)
WHERE traffic_source IS NOT NULL
WINDOW bars AS (PARTITION BY channel_id ORDER BY views DESC, traffic_source)
QUALIFY row_number() OVER bars = 1

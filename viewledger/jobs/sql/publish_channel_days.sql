WITH delivered AS (
    SELECT 'dates' AS dataset, channel_id, date, '' AS label, exported_at, views, coalesce(gain, 0) AS gain FROM dates
    UNION ALL SELECT 'content', channel_id, date, video_id, exported_at, views, NULL FROM content
    UNION ALL SELECT 'traffic', channel_id, date, traffic_source, exported_at, views, NULL FROM traffic
    UNION ALL SELECT 'countries', channel_id, date, geography, exported_at, views, NULL FROM countries
    UNION ALL SELECT 'audience', channel_id, date, subscription_status, exported_at, views, NULL FROM subscriptions
),
latest AS (
    SELECT * FROM delivered WHERE date IS NOT NULL AND label IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY dataset, channel_id, date, label ORDER BY exported_at DESC, views DESC NULLS LAST, gain DESC
    )
)
SELECT
    channel_id,
    date,
    any_value(latest.views) FILTER (dataset = 'dates') AS views,
    any_value(gain) AS subs_gained,
    (sum(latest.views) FILTER (dataset = 'content'))::BIGINT AS playlist_views,
    first(label ORDER BY latest.views DESC, label) FILTER (dataset = 'content' AND latest.views > 0) AS top_video_id,
    first(label ORDER BY latest.views DESC, label) FILTER (dataset = 'traffic' AND latest.views > 0) AS top_source,
    first(label ORDER BY latest.views DESC, label) FILTER (dataset = 'countries' AND latest.views > 0) AS top_country,
    CASE WHEN sum(latest.views) FILTER (dataset = 'audience') > 0 THEN
        coalesce(sum(latest.views) FILTER (dataset = 'audience' AND label ILIKE '%sub%' AND label NOT ILIKE '%not%'), 0)
        / sum(latest.views) FILTER (dataset = 'audience')
    END AS subscribed_share
FROM latest
GROUP BY channel_id, date

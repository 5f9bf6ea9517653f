WITH
kept AS (
    SELECT *
    FROM (
        SELECT 'daily' AS export, channel_id, date, NULL AS label, views, exported_at FROM dates
        UNION ALL SELECT 'traffic', channel_id, date, traffic_source, views, exported_at FROM traffic
        UNION ALL SELECT 'audience', channel_id, date, subscription_status, views, exported_at FROM subscriptions
    )
    WHERE date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY export, channel_id, date, label ORDER BY exported_at DESC, views DESC NULLS LAST
    ) = 1
),
figures AS (
    SELECT
        channel_id,
        date,
        sum(coalesce(views, 0)) FILTER (export = 'daily')::BIGINT AS daily_views,
        sum(coalesce(views, 0)) FILTER (export = 'traffic')::BIGINT AS traffic_views,
        sum(coalesce(views, 0)) FILTER (export = 'audience')::BIGINT AS audience_views
    FROM kept GROUP BY ALL
)
SELECT *, if(daily_views + traffic_views + audience_views IS NULL, 'missing', 'mismatch') AS problem
FROM figures
WHERE (daily_views = traffic_views AND traffic_views = audience_views) IS NOT TRUE

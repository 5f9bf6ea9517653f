WITH
used AS (
    SELECT *, exported_at::DATE - date AS delay
    FROM (
        SELECT 'content_daily' AS table_name, channel_id, date, exported_at FROM content
        UNION ALL SELECT 'traffic_daily', channel_id, date, exported_at FROM traffic
        UNION ALL SELECT 'geography_daily', channel_id, date, exported_at FROM countries
        UNION ALL SELECT 'subscription_daily', channel_id, date, exported_at FROM subscriptions
        UNION ALL SELECT 'channel_daily', channel_id, date, exported_at FROM dates
    )
    WHERE date IS NOT NULL
),
expected AS (
    SELECT
        channel_id,
        unnest(['content_daily', 'traffic_daily', 'geography_daily', 'subscription_daily', 'channel_daily'])
            AS table_name
    FROM channels
)
SELECT
    channel_id,
    table_name,
    max(date) AS last_day,
    max(exported_at) AS last_exported_at,
    (max(network_day) - max(date))::INT AS days_behind,
    max(delay)::INT AS max_delay,
    count(*) FILTER (delay > 7) AS late_rows
FROM expected
LEFT JOIN used USING (channel_id, table_name)
LEFT JOIN (SELECT table_name, max(date) AS network_day FROM used GROUP BY ALL) USING (table_name)
GROUP BY ALL

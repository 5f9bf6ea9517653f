SELECT
    channel_id,
    row_number() OVER (PARTITION BY channel_id ORDER BY views DESC NULLS LAST, subscription_status)::INT AS rank,
    subscription_status,
    views
FROM (SELECT channel_id, subscription_status, sum(views)::BIGINT AS views FROM subscriptions GROUP BY ALL)
WHERE subscription_status IS NOT NULL

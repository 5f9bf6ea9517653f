SELECT
    *,
    if(total_views > 0, subscribed_views / total_views, NULL) AS share,
    if(sum(total_views) OVER so_far > 0, sum(subscribed_views) OVER so_far / sum(total_views) OVER so_far, NULL)
        AS share_to_date
FROM (
    SELECT
        channel_id,
        month,
        sum(views)::BIGINT AS total_views,
        coalesce(sum(views) FILTER (subscribed), 0)::BIGINT AS subscribed_views
    FROM subscriptions
    WHERE date IS NOT NULL AND subscription_status IS NOT NULL AND views IS NOT NULL
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY channel_id ORDER BY month)

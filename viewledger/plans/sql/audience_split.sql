WITH
totals AS (
    SELECT channel_id, sum(views) AS everybody, coalesce(sum(views) FILTER (subscribed), 0) AS members
    FROM subscriptions WHERE subscription_status IS NOT NULL GROUP BY ALL HAVING everybody > 0
),
segments AS (
    SELECT channel_id, 'Subscribed' AS segment, members::BIGINT AS views, members / everybody AS share FROM totals
    UNION ALL
    SELECT channel_id, 'Not subscribed', (everybody - members)::BIGINT, 1 - members / everybody FROM totals
)
SELECT
    segments.*,
    format('{}  ·  {}%   ({:,} views)', segment, round_even(share * 100, 0)::BIGINT, views) AS label,
    format(
        'Subscribers contribute {}% of views — non-subs drive {}%',
        round_even(members / everybody * 100, 0)::BIGINT,
        round_even((1 - members / everybody) * 100, 0)::BIGINT
    ) AS headline
FROM segments JOIN totals USING (channel_id)

WITH periods AS (
    SELECT channel_id, 'week' AS grain, week AS period_start, sum(views)::BIGINT AS views, count(*)::INT AS days
    FROM channel_days GROUP BY ALL
    UNION ALL
    SELECT channel_id, 'month', month, sum(views)::BIGINT, count(*)::INT FROM channel_days GROUP BY ALL
)
SELECT
    this.*,
    earlier.views AS previous_views,
    if(earlier.views > 0, (this.views - earlier.views) / earlier.views, NULL) AS growth
FROM periods this
LEFT JOIN periods earlier
    ON earlier.channel_id = this.channel_id
    AND earlier.grain = this.grain
    AND earlier.period_start = this.period_start - if(this.grain = 'week', INTERVAL 7 DAY, INTERVAL 1 MONTH)

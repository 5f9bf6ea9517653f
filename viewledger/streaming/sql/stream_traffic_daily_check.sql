WITH checked AS (
    SELECT
        channel_id,
        views,
        (
            SELECT max(dates.views)
            FROM dates
            WHERE dates.channel_id = traffic.channel_id
                AND dates.date = traffic.date
                AND abs(epoch_us(dates.exported_at) - epoch_us(traffic.exported_at)) <= 3600000000
        ) AS daily_total
    FROM traffic
    WHERE date IS NOT NULL AND views IS NOT NULL
)
SELECT
    channel_id,
    count(daily_total) AS matched_rows,
    count(*) - count(daily_total) AS unmatched_rows,
    count(*) FILTER (views > daily_total) AS excess_rows,
    coalesce(sum(views) FILTER (daily_total IS NULL), 0)::BIGINT AS unmatched_views
FROM checked
GROUP BY channel_id

WITH
used AS (FROM content WHERE video_id IS NOT NULL AND views IS NOT NULL AND date IS NOT NULL),
releases AS (SELECT channel_id, video_id, min(published) AS published FROM used GROUP BY ALL),
days AS (SELECT channel_id, video_id, date, sum(views) AS day_views FROM used GROUP BY ALL),
videos AS (
    SELECT
        channel_id,
        video_id,
        sum(day_views)::BIGINT AS views,
        published,
        sum(if(date - published BETWEEN 0 AND 6, day_views, 0)) FILTER (published IS NOT NULL)::BIGINT
            AS first_week_views,
        first(date ORDER BY day_views DESC, date) AS peak_date
    FROM days JOIN releases USING (channel_id, video_id)
    GROUP BY ALL
),
totals AS (SELECT channel_id, sum(views) AS total FROM videos GROUP BY ALL HAVING total > 0)
SELECT
    videos.*,
    row_number() OVER best_first::INT AS rank,
    views / total AS share,
    sum(views) OVER best_first / total AS cumulative_share
FROM videos LEFT JOIN totals USING (channel_id)
WINDOW best_first AS (PARTITION BY channel_id ORDER BY views DESC, video_id)

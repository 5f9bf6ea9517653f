SELECT
    channel_id,
    video_id,
    count(*) AS points,
    exp(regr_intercept(ln(views), ln(age + 1))) AS launch_views,
    pow(2, regr_slope(ln(views), ln(age + 1))) AS kept_per_doubling
FROM (
    SELECT channel_id, video_id, date - published AS age, sum(views) AS views
    FROM content WHERE video_id IS NOT NULL AND date >= published GROUP BY ALL
)
WHERE views > 0
GROUP BY ALL
HAVING points >= 3

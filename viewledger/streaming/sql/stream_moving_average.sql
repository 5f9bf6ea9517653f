WITH figures AS (
    SELECT channel_id, date, last(views ORDER BY exported_at, views) AS figure
    FROM dates WHERE date IS NOT NULL AND views IS NOT NULL GROUP BY ALL
)
SELECT
    channel_id,
    window_end,
    count(*)::INT AS days,
    avg(figure) AS mean_views,
    max(figure) AS peak_views,
    first(date ORDER BY figure DESC, date) AS peak_date
FROM (SELECT *, date + unnest([0, 1, 2, 3, 4, 5, 6]) AS window_end FROM figures)
GROUP BY ALL

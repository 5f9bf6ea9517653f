WITH days AS (
    SELECT
        *,
        string_split(average_view_duration, ':') AS clock,
        CASE WHEN regexp_full_match(average_view_duration, '[0-9]{1,3}:[0-5][0-9]:[0-5][0-9]')
            THEN clock[1]::INT * 3600 + clock[2]::INT * 60 + clock[3]::INT
        END AS seconds,
        if(isfinite(average_percentage_viewed), average_percentage_viewed, NULL) AS percentage
    FROM dates WHERE date IS NOT NULL
)
SELECT
    channel_id,
    month,
    coalesce(sum(days.views), 0)::BIGINT AS views,
    coalesce(sum(watch_time_hours) FILTER (isfinite(watch_time_hours)), 0) AS watch_hours,
    coalesce(sum(playlist_saves), 0)::BIGINT AS playlist_saves,
    sum(seconds * days.views) FILTER (days.views > 0) / sum(days.views) FILTER (days.views > 0 AND seconds IS NOT NULL)
        AS avg_view_seconds,
    sum(percentage * days.views) FILTER (days.views > 0)
        / sum(days.views) FILTER (days.views > 0 AND percentage IS NOT NULL) AS avg_percentage_viewed,
    avg(impressions_ctr) FILTER (isfinite(impressions_ctr)) AS mean_ctr
FROM days
GROUP BY channel_id, month

SELECT
    channel_id,
    isodow(date)::INT AS weekday,
    count(*) AS days,
    avg(views) AS mean_views,
    median(views::DOUBLE) AS median_views,
    if(average_day > 0, mean_views / average_day, NULL) AS weekday_index
FROM (SELECT *, avg(views) OVER (PARTITION BY channel_id) AS average_day FROM channel_days)
GROUP BY channel_id, weekday, average_day

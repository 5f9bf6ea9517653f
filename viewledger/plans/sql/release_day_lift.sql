SELECT
    channel_id,
    count(released) AS release_days,
    count(*) - count(released) AS other_days,
    avg(views) FILTER (released) AS release_mean,
    avg(views) FILTER (released IS NULL) AS other_mean,
    if(other_mean > 0, release_mean / other_mean, NULL) AS lift
FROM channel_days
LEFT JOIN (SELECT DISTINCT channel_id, published AS date, true AS released FROM content) USING (channel_id, date)
GROUP BY channel_id

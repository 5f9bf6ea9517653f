SELECT
    channel_id,
    date,
    subs_gained,
    sum(subs_gained) OVER so_far AS subs_to_date,
    sum(views) OVER so_far::BIGINT AS views_to_date,
    if(views_to_date > 0, 1000 * subs_to_date / views_to_date, NULL) AS subs_per_1000_views
FROM (
    SELECT channel_id, date, coalesce(sum(gain), 0) AS subs_gained, coalesce(sum(views), 0) AS views
    FROM dates WHERE date IS NOT NULL GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY channel_id ORDER BY date)

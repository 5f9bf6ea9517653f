SELECT
    channel_id,
    date AS peak_date,
    views AS peak_views,
    format('Daily views peaked at {:,} on {}', views, strftime(date, '%b %d, %Y')) AS headline
FROM channel_days
QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY views DESC, date) = 1

SELECT
    channel_id,
    row_number() OVER bars::INT AS rank,
    traffic_source,
    views,
    views / coalesce(nullif(sum(views) OVER (PARTITION BY channel_id), 0), 1) AS share,
    if(views >= 1000, format('{:,}', views), views::VARCHAR) AS value_label,
    lower(traffic_source) = lower(first(traffic_source) OVER bars) AS is_leader
FROM (SELECT channel_id, traffic_source, coalesce(sum(views), 0)::BIGINT AS views FROM traffic GROUP BY ALL)
WHERE traffic_source IS NOT NULL
WINDOW bars AS (PARTITION BY channel_id ORDER BY views DESC, traffic_source)

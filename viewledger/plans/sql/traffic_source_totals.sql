SELECT
    row_number() OVER (ORDER BY total_views DESC NULLS LAST, source NULLS FIRST)::INT AS rank,
    coalesce(source, 'Unknown') AS traffic_source,
    total_views
FROM (SELECT traffic_source AS source, sum(views)::BIGINT AS total_views FROM traffic GROUP BY ALL)

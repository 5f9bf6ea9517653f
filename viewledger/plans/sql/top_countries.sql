SELECT
    row_number() OVER (ORDER BY total_views DESC NULLS LAST, geography NULLS FIRST)::INT AS rank,
    coalesce(geography, 'Unknown') AS country,
    total_views
FROM (SELECT geography, sum(views)::BIGINT AS total_views FROM countries GROUP BY ALL)
QUALIFY rank <= 10

SELECT
    week AS week_start,
    geography AS country,
    count(*) AS row_count,
    coalesce(sum(countries.views), 0)::BIGINT AS views,
    coalesce(sum(countries.views) FILTER (exported_at::DATE - date > 7), 0)::BIGINT AS late_views
FROM countries
WHERE date IS NOT NULL AND geography IS NOT NULL
GROUP BY ALL

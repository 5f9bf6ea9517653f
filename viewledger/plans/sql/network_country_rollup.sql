WITH
used AS (
    SELECT channel_id, month, upper(geography) AS country, views
    FROM countries WHERE date IS NOT NULL AND geography IS NOT NULL
),
levels AS (
    SELECT 'month_country' AS level, month, country, channel_id, views FROM used
    UNION ALL SELECT 'month', month, NULL, channel_id, views FROM used
    UNION ALL SELECT 'country', NULL, country, channel_id, views FROM used
    UNION ALL SELECT 'all', NULL, NULL, channel_id, views FROM used
)
SELECT
    level,
    month,
    country,
    coalesce(country_name, country) AS label,
    coalesce(sum(levels.views), 0)::BIGINT AS views,
    count(DISTINCT channel_id) FILTER (levels.views > 0) AS channels
FROM levels LEFT JOIN country_names ON code = country
GROUP BY ALL

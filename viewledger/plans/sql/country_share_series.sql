WITH shown AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY channel_id ORDER BY views DESC, country)::INT AS rank,
        count(*) OVER (PARTITION BY channel_id) AS countries_reported
    FROM (SELECT channel_id, geography AS country, coalesce(sum(views), 0)::BIGINT AS views FROM countries GROUP BY ALL)
    WHERE country IS NOT NULL
    QUALIFY rank <= 10
)
SELECT
    channel_id,
    rank,
    country,
    coalesce(country_name, country) AS label,
    views,
    views / coalesce(nullif(sum(views) OVER (PARTITION BY channel_id), 0), 1) AS share,
    countries_reported,
    lower(label) = lower(first(label) OVER (PARTITION BY channel_id ORDER BY rank)) AS is_leader
FROM shown LEFT JOIN country_names ON code = upper(country)

SELECT
    channel_id,
    month,
    count(*)::INT AS days,
    count(*) FILTER (first_figure != final_figure)::INT AS restated_days,
    sum(first_figure)::BIGINT AS first_views,
    sum(final_figure)::BIGINT AS final_views,
    max(abs(final_figure - first_figure)) AS largest_change
FROM (
    SELECT
        channel_id,
        month,
        date,
        first(views ORDER BY exported_at, views DESC) AS first_figure,
        first(views ORDER BY exported_at DESC, views DESC) AS final_figure
    FROM dates WHERE date IS NOT NULL AND views IS NOT NULL GROUP BY ALL
)
GROUP BY ALL

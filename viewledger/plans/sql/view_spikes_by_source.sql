WITH
spikes AS (
    SELECT channel_id, date, views, sum(views) OVER earlier AS usual, list(date) OVER earlier AS baseline_days
    FROM channel_days
    WINDOW earlier AS (PARTITION BY channel_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    QUALIFY len(baseline_days) = 7 AND usual > 0 AND 7 * views > 2 * usual
),
sources AS (
    SELECT
        channel_id,
        spikes.date,
        traffic_source AS top_source,
        sum(traffic.views) FILTER (traffic.date = spikes.date)::BIGINT AS source_views,
        coalesce(sum(traffic.views) FILTER (list_contains(baseline_days, traffic.date)), 0) AS source_usual
    FROM spikes JOIN traffic USING (channel_id)
    WHERE traffic_source IS NOT NULL
    GROUP BY ALL
),
top_sources AS (
    FROM sources
    WHERE source_views IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY channel_id, date ORDER BY 7 * source_views - source_usual DESC, top_source
    ) = 1
)
SELECT channel_id, date, views, usual / 7 AS baseline, top_source, source_views
FROM spikes LEFT JOIN top_sources USING (channel_id, date)

WITH gaps AS (
    SELECT channel_id, lag(date) OVER (PARTITION BY channel_id ORDER BY date) + 1 AS gap_start, date - 1 AS gap_end
    FROM channel_days
    QUALIFY gap_start <= gap_end
)
SELECT gaps.*, (gap_end - gap_start + 1)::INT AS days, count(DISTINCT date)::INT AS blank_days
FROM gaps LEFT JOIN dates ON dates.channel_id = gaps.channel_id AND date BETWEEN gap_start AND gap_end
GROUP BY ALL

SELECT channel_id, date, views, coalesce(gain, 0) AS subs_gained, exported_at
FROM dates
WHERE date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY channel_id, date ORDER BY exported_at DESC, views DESC NULLS LAST, subs_gained DESC
) = 1

SELECT date, coalesce(sum(gain), 0) AS subs_gained FROM dates WHERE date IS NOT NULL GROUP BY date

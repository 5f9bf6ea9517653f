SELECT date, sum(views)::BIGINT AS views FROM dates WHERE date IS NOT NULL GROUP BY date

SELECT today.channel_id, today.date, today.views, count(*)::INT AS days_in_window, avg(recent.views) AS rolling_7
FROM channel_days today
JOIN channel_days recent ON recent.channel_id = today.channel_id AND today.date - recent.date BETWEEN 0 AND 6
GROUP BY ALL

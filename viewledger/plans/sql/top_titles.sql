SELECT row_number() OVER (ORDER BY playlist_views DESC NULLS LAST, title NULLS FIRST)::INT AS rank, *
FROM (SELECT title, sum(views)::BIGINT AS playlist_views FROM content GROUP BY title)
QUALIFY rank <= 10

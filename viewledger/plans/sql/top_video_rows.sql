SELECT row_number() OVER (ORDER BY views DESC NULLS LAST, video_id, title)::INT AS rank, *
FROM (SELECT coalesce(video_id, '') AS video_id, coalesce(title, '') AS title, views FROM content)
QUALIFY rank <= 10

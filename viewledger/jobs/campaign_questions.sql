/* Five questions about the whole network; each answer is numbered in its position. */

-- Which single records have the most views?
WITH best AS (
    SELECT ifnull(video_id, '') AS label, ifnull(title, '') AS title, views
    FROM content ORDER BY 3 DESC NULLS LAST, 1, 2 LIMIT 10
)
SELECT row_number() OVER (ORDER BY views DESC NULLS LAST, label, title) AS position, * FROM best;

-- How do viewers arrive? A missing source is named only after ranking.
WITH sources AS (SELECT traffic_source AS source, sum(views) AS views FROM traffic GROUP BY 1)
SELECT row_number() OVER (ORDER BY views DESC NULLS LAST, source NULLS FIRST) AS position,
       ifnull(source, 'Unknown') AS label, views
FROM sources;

-- In which ten countries do most of them live?
WITH best AS (
    SELECT country, sum(views) AS views FROM geography GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST LIMIT 10
)
SELECT row_number() OVER (ORDER BY views DESC NULLS LAST, country NULLS FIRST) AS position,
       ifnull(country, 'Unknown') AS label, views
FROM best;

-- How many subscribe, day by day?
WITH gains AS (SELECT date, sum(subs_gained) AS subs_gained FROM dates GROUP BY 1)
SELECT row_number() OVER (ORDER BY date NULLS FIRST) AS position, cast(date AS TEXT) AS label, subs_gained FROM gains;

-- How much of the watching is done by subscribers?
WITH audiences AS (SELECT audience_type AS label, sum(views) AS views FROM subscriptions GROUP BY 1)
SELECT row_number() OVER (ORDER BY views DESC NULLS LAST, label NULLS FIRST) AS position, * FROM audiences;

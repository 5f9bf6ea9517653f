SELECT row_number() OVER (ORDER BY views DESC NULLS LAST, audience_type NULLS FIRST)::INT AS rank, *
FROM (SELECT subscription_status AS audience_type, sum(views)::BIGINT AS views FROM subscriptions GROUP BY ALL)

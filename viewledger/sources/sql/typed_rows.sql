WITH
report_days AS (
    SELECT report_date, TRY_CAST(report_date AS DATE) AS date
    FROM (
        SELECT report_date FROM content_daily
        UNION SELECT report_date FROM traffic_daily
        UNION SELECT report_date FROM geography_daily
        UNION SELECT report_date FROM subscription_daily
        UNION SELECT report_date FROM channel_daily
    )
    WHERE regexp_full_match(report_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND report_date NOT LIKE '0000%'
),
calendar AS (
    SELECT *, date_trunc('month', date)::DATE AS month, date_trunc('week', date)::DATE AS week FROM report_days
),
content AS (
    SELECT
        * REPLACE (make_timestamp(epoch_us(exported_at)) AS exported_at),
        video_title AS title,
        views_from_playlist AS views,
        CASE
            WHEN regexp_full_match(video_publish_time, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}')
                AND video_publish_time NOT LIKE '%0000'
            THEN try_strptime(video_publish_time, '%b %d, %Y')::DATE
        END AS published
    FROM content_daily LEFT JOIN calendar USING (report_date)
),
traffic AS (
    SELECT * REPLACE (make_timestamp(epoch_us(exported_at)) AS exported_at)
    FROM traffic_daily LEFT JOIN calendar USING (report_date)
),
countries AS (
    SELECT * REPLACE (make_timestamp(epoch_us(exported_at)) AS exported_at)
    FROM geography_daily LEFT JOIN calendar USING (report_date)
),
subscriptions AS (
    SELECT
        * REPLACE (make_timestamp(epoch_us(exported_at)) AS exported_at),
        subscription_status ILIKE '%sub%' AND subscription_status NOT ILIKE '%not%' AS subscribed
    FROM subscription_daily LEFT JOIN calendar USING (report_date)
),
dates AS (
    SELECT
        * REPLACE (make_timestamp(epoch_us(exported_at)) AS exported_at),
        CASE
            WHEN regexp_full_match(subscribers_gained, ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *')
                AND isfinite(TRY_CAST(subscribers_gained AS DOUBLE))
            THEN TRY_CAST(subscribers_gained AS DOUBLE)
        END AS gain
    FROM channel_daily LEFT JOIN calendar USING (report_date)
),
channel_days AS (
    SELECT channel_id, date, month, week, sum(views)::BIGINT AS views
    FROM dates
    WHERE date IS NOT NULL AND views IS NOT NULL
    GROUP BY ALL
)

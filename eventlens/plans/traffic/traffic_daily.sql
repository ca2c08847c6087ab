-- Page views, visitors and first-time visitors per day.
WITH dated AS (
    SELECT user_id, CAST(make_timestamp((epoch_s + 28800) * 1000000) AS DATE) AS day
    FROM behavior_events
    WHERE lower(behavior) = 'pv' AND epoch_s IS NOT NULL
)
SELECT
    day,
    count(*) AS page_views,
    count(DISTINCT user_id) AS visitors,
    count(DISTINCT user_id) FILTER (WHERE day = first_day) AS new_visitors
FROM (SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day FROM dated)
GROUP BY day

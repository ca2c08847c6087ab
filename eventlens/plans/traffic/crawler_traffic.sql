-- Each hour's views and users, apart for those who are active in 20 hours of that day.
WITH views AS (
    SELECT
        user_id,
        (CAST(floor(epoch_s / 3600) AS BIGINT) + 1) * 3600 AS window_end,
        floor((epoch_s + 28800) / 86400) AS day
    FROM behavior_events
    WHERE lower(behavior) = 'pv' AND epoch_s IS NOT NULL
),
judged AS (
    SELECT *, user_id IS NOT NULL AND count(DISTINCT window_end) OVER own_day >= 20 AS is_crawler
    FROM views
    WINDOW own_day AS (PARTITION BY user_id, day)
)
SELECT
    window_end,
    count(*) FILTER (WHERE is_crawler) AS crawler_views,
    count(DISTINCT user_id) FILTER (WHERE is_crawler) AS crawlers,
    count(*) FILTER (WHERE NOT is_crawler) AS kept_views,
    count(DISTINCT user_id) FILTER (WHERE NOT is_crawler) AS kept_visitors
FROM judged
GROUP BY window_end

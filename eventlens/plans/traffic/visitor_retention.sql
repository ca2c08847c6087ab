-- How many of each day's first-time visitors are there on later days.
WITH visits AS (
    SELECT DISTINCT user_id, CAST(make_timestamp((epoch_s + 28800) * 1000000) AS DATE) AS day
    FROM behavior_events
    WHERE lower(behavior) = 'pv' AND user_id IS NOT NULL AND epoch_s IS NOT NULL
),
cohorts AS (
    SELECT user_id, min(day) AS cohort_day, count(*) OVER (PARTITION BY min(day)) AS cohort_size
    FROM visits
    GROUP BY user_id
)
SELECT
    cohort_day,
    CAST(day - cohort_day AS BIGINT) AS days_later,
    count(*) AS visitors,
    count(*) / min(cohort_size) AS share
FROM visits
JOIN cohorts USING (user_id)
GROUP BY ALL

-- The total of page views per hour.
SELECT
    'pv' AS metric,
    (CAST(floor(epoch_s / 3600) AS BIGINT) + 1) * 3600 AS window_end,
    count(*) AS cnt
FROM behavior_events
WHERE lower(behavior) = 'pv' AND epoch_s IS NOT NULL
GROUP BY ALL

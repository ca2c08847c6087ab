-- The exact number of visitors per hour.
SELECT
    'uv' AS metric,
    (CAST(floor(epoch_s / 3600) AS BIGINT) + 1) * 3600 AS window_end,
    count(DISTINCT user_id) AS cnt
FROM behavior_events
WHERE lower(behavior) = 'pv' AND user_id IS NOT NULL AND epoch_s IS NOT NULL
GROUP BY ALL

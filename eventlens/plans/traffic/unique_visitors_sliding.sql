-- The exact visitors per sliding hour.
SELECT
    (CAST(floor(epoch_s / 300) AS BIGINT) + k) * 300 AS window_end,
    count(DISTINCT user_id) AS visitors
FROM behavior_events, range(1, 13) AS slides(k)
WHERE lower(behavior) = 'pv' AND user_id IS NOT NULL AND epoch_s IS NOT NULL
GROUP BY ALL

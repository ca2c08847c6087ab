-- The bitmap positions that each hour's views took before the log's clock closed it.
WITH clocked AS (
    SELECT
        *,
        max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM behavior_events
),
views AS (
    SELECT
        *,
        (CAST(floor(epoch_s / 3600) AS BIGINT) + 1) * 3600 AS window_end,
        coalesce(clock >= window_end, false) AS is_late,
        list_reduce(
            [CAST(ascii(c) AS BIGINT) FOR c IN string_split(CAST(user_id AS VARCHAR), '')],
            lambda h, code: (h * 61 + code) % (1 << 29)
        ) AS bit_no
    FROM clocked
    WHERE lower(behavior) = 'pv' AND user_id IS NOT NULL AND epoch_s IS NOT NULL
)
SELECT 'uv' AS metric, window_end, count(DISTINCT bit_no) AS cnt
FROM views
WHERE NOT is_late
GROUP BY window_end

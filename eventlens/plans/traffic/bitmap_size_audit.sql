-- Exact visitors against bitmap positions, per hour and bitmap size.
WITH hashed AS (
    SELECT
        *,
        (CAST(floor(epoch_s / 3600) AS BIGINT) + 1) * 3600 AS window_end,
        list_reduce(
            [CAST(ascii(c) AS BIGINT) FOR c IN string_split(CAST(user_id AS VARCHAR), '')],
            lambda h, code: (h * 61 + code) % (1 << size_log2)
        ) AS bit_no
    FROM behavior_events, (VALUES (10), (16), (22), (29)) AS sizes(size_log2)
    WHERE lower(behavior) = 'pv' AND user_id IS NOT NULL AND epoch_s IS NOT NULL
)
SELECT
    window_end,
    size_log2,
    count(DISTINCT user_id) AS visitors,
    count(DISTINCT bit_no) AS positions,
    (visitors - positions) / visitors AS undercount
FROM hashed
GROUP BY window_end, size_log2

-- The number of bitmap positions that each hour's visitors take.
WITH hashed AS (
    SELECT
        *,
        (CAST(floor(epoch_s / 3600) AS BIGINT) + 1) * 3600 AS window_end,
        list_reduce(
            [CAST(ascii(c) AS BIGINT) FOR c IN string_split(CAST(user_id AS VARCHAR), '')],
            lambda h, code: (h * 61 + code) % (1 << 29)
        ) AS bit_no
    FROM behavior_events
    WHERE lower(behavior) = 'pv' AND user_id IS NOT NULL AND epoch_s IS NOT NULL
)
SELECT 'uv' AS metric, window_end, count(DISTINCT bit_no) AS cnt FROM hashed GROUP BY ALL

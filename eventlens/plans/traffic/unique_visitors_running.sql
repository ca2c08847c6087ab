-- The views that take a new bitmap position in their hour, numbered.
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
),
firsts AS (
    SELECT * FROM hashed
    QUALIFY row_number() OVER (PARTITION BY window_end, bit_no ORDER BY epoch_s, seq) = 1
)
SELECT
    window_end,
    row_number() OVER (PARTITION BY window_end ORDER BY epoch_s, seq) AS cnt,
    seq,
    user_id,
    epoch_s
FROM firsts

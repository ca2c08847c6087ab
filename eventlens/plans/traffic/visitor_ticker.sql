-- The views that take a new bitmap position in their open hour, numbered, and the late views.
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
),
shown AS (
    SELECT * FROM views
    QUALIFY is_late OR row_number() OVER (PARTITION BY window_end, bit_no ORDER BY seq) = 1
)
SELECT
    seq,
    user_id,
    epoch_s,
    window_end,
    is_late,
    CASE WHEN NOT is_late THEN row_number() OVER (PARTITION BY window_end ORDER BY seq) END AS cnt
FROM shown

-- Every click of a province and window as passed, capped or late, judged in order of arrival.
WITH clocked AS (
    SELECT
        *,
        (CAST(floor((epoch_s + 28800) / 86400) AS BIGINT) + 1) * 86400 - 28800 AS day_end,
        max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM ad_clicks
    WHERE epoch_s IS NOT NULL
),
dated AS (SELECT *, coalesce(clock >= day_end, false) AS is_expired FROM clocked),
judged AS (
    SELECT *, user_id IS NOT NULL AND ad_id IS NOT NULL AND row_number() OVER own > 100 AS is_over
    FROM dated
    WINDOW own AS (PARTITION BY user_id, ad_id, day_end, is_expired ORDER BY seq)
),
placed AS (
    SELECT
        province,
        is_over,
        (CAST(floor(epoch_s / 300) AS BIGINT) + k) * 300 AS window_end,
        is_expired OR coalesce(clock >= window_end, false) AS is_late
    FROM judged, range(1, 13) AS slides(k)
)
SELECT
    province,
    window_end,
    count(*) FILTER (WHERE NOT is_late AND NOT is_over) AS n_passed,
    count(*) FILTER (WHERE NOT is_late AND is_over) AS n_capped,
    count(*) FILTER (WHERE is_late) AS n_late
FROM placed
GROUP BY ALL

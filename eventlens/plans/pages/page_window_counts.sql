-- Requests per page and sliding ten minutes, on time and with stragglers.
WITH clocked AS (
    SELECT
        *,
        max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM access_events
),
requests AS (
    SELECT * FROM clocked
    WHERE upper(http_method) = 'GET' AND epoch_s IS NOT NULL
        AND NOT regexp_matches(url, '\.(css|js|png|ico)$')
),
placed AS (
    SELECT url, clock, (CAST(floor(epoch_s / 5) AS BIGINT) + k) * 5 AS window_end
    FROM requests, range(1, 121) AS slides(k)
    WHERE clock IS NULL OR clock < window_end + 61
)
SELECT
    url,
    window_end,
    count(*) FILTER (WHERE clock IS NULL OR clock <= window_end) AS on_time_cnt,
    count(*) AS cnt
FROM placed
GROUP BY ALL

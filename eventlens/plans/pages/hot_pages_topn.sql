-- The top three pages per sliding ten minutes, with stragglers up to a minute late.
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
),
counts AS (SELECT url, window_end, count(*) AS cnt FROM placed GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS row_num
    FROM counts
    QUALIFY row_num <= 3
)
SELECT window_end, row_num, url, cnt FROM ranked

-- Each window's top three at its close, and at every later second at which they changed.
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
arrivals AS (
    SELECT url, window_end, greatest(clock, window_end) AS as_of_s, count(*) AS n
    FROM placed
    GROUP BY ALL
),
counts AS (
    SELECT m.window_end, m.as_of_s, a.url, CAST(sum(a.n) AS BIGINT) AS cnt
    FROM (SELECT DISTINCT window_end, as_of_s FROM arrivals) AS m
    JOIN arrivals AS a ON a.window_end = m.window_end AND a.as_of_s <= m.as_of_s
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY window_end, as_of_s ORDER BY cnt DESC, url) AS row_num
    FROM counts
    QUALIFY row_num <= 3
),
changed AS (
    SELECT window_end, as_of_s
    FROM (
        SELECT window_end, as_of_s, list({'url': url, 'cnt': cnt} ORDER BY row_num) AS ranking
        FROM ranked
        GROUP BY ALL
    )
    QUALIFY ranking IS DISTINCT FROM lag(ranking) OVER (PARTITION BY window_end ORDER BY as_of_s)
)
SELECT
    window_end,
    dense_rank() OVER (PARTITION BY window_end ORDER BY as_of_s) - 1 AS revision,
    as_of_s,
    row_num,
    url,
    cnt
FROM ranked
JOIN changed USING (window_end, as_of_s)

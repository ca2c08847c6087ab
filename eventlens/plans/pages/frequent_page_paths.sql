-- Grows routes one step at a time, and goes on only with those that enough visits take.
WITH RECURSIVE requests AS (
    SELECT *, coalesce(epoch_s - lag(epoch_s) OVER in_order > 1800, true) AS is_entry
    FROM access_events
    WHERE upper(http_method) = 'GET' AND ip IS NOT NULL AND epoch_s IS NOT NULL
        AND NOT regexp_matches(url, '\.(css|js|png|ico)$')
    WINDOW in_order AS (PARTITION BY ip ORDER BY epoch_s, seq)
),
visited AS (
    SELECT *, count(*) FILTER (WHERE is_entry) OVER (ORDER BY ip, epoch_s, seq) AS visit
    FROM requests
),
moves AS (
    SELECT * FROM visited
    QUALIFY url IS DISTINCT FROM lag(url) OVER (PARTITION BY visit ORDER BY epoch_s, seq)
),
steps AS MATERIALIZED (
    SELECT
        visit,
        url,
        row_number() OVER (PARTITION BY visit ORDER BY epoch_s, seq) AS step_no,
        greatest(10, max(visit) OVER () / 10000) AS needed
    FROM moves
),
routes AS (
    SELECT visit, step_no, [url] AS urls, CAST(0 AS BIGINT) AS visits FROM steps
    UNION ALL
    SELECT
        s.visit,
        s.step_no,
        list_append(r.urls, s.url),
        count(DISTINCT s.visit) OVER (PARTITION BY r.urls, s.url) AS n
    FROM routes AS r
    JOIN steps AS s ON s.visit = r.visit AND s.step_no = r.step_no + 1
    QUALIFY n >= s.needed
)
SELECT
    len(urls) AS n_steps,
    row_number() OVER (PARTITION BY len(urls) ORDER BY visits DESC, urls) AS row_num,
    array_to_string(urls, ' > ') AS path,
    visits
FROM (SELECT DISTINCT urls, visits FROM routes WHERE len(urls) > 1)

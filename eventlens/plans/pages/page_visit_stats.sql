-- Per page, how often visits hold it, start and end there, and how long they stay.
WITH requests AS (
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
stays AS (
    SELECT *, lead(epoch_s) OVER (PARTITION BY visit ORDER BY epoch_s, seq) - epoch_s AS stay_s
    FROM visited
)
SELECT
    url,
    count(*) AS requests,
    count(DISTINCT visit) AS visits,
    count(*) FILTER (WHERE is_entry) AS entries,
    count(*) FILTER (WHERE stay_s IS NULL) AS exits,
    count(*) FILTER (WHERE is_entry AND stay_s IS NULL) AS bounces,
    avg(stay_s) AS mean_stay_s
FROM stays
GROUP BY url

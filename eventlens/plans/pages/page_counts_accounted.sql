-- Requests per page and minute that a watermark counts and drops, when the log comes in six batches.
WITH bounds AS (SELECT min(seq) AS first_seq, (max(seq) - min(seq)) // 6 + 1 AS width FROM access_events),
batched AS (
    SELECT
        url,
        epoch_s,
        (seq - first_seq) // width AS batch,
        upper(http_method) = 'GET' AND epoch_s BETWEEN 0 AND 4294967296
            AND NOT regexp_matches(url, '\.(css|js|png|ico)$') AS is_request
    FROM access_events, bounds
),
clocks AS (
    SELECT
        batch,
        max(max(epoch_s) FILTER (is_request))
            OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS clock
    FROM batched
    GROUP BY batch
),
judged AS (
    SELECT
        url,
        (epoch_s // 60 + 1) * 60 AS window_end,
        coalesce(window_end + 61 < clock, false) AS is_late
    FROM batched JOIN clocks USING (batch)
    WHERE is_request
)
SELECT url, window_end, count(*) FILTER (NOT is_late) AS cnt, count(*) FILTER (is_late) AS late_cnt
FROM judged
GROUP BY ALL

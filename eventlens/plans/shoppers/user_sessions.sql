-- Each user's visits, which end after 30 quiet minutes.
WITH gaps AS (
    SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS gap_s
    FROM behavior_events
    WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (WHERE gap_s > 1800)
            OVER (PARTITION BY user_id ORDER BY epoch_s) AS visit_no
    FROM gaps
)
SELECT
    user_id,
    min(epoch_s) AS start_s,
    max(epoch_s) AS end_s,
    count(*) AS n_events,
    count(*) FILTER (WHERE behavior = 'pv') AS views,
    count(*) FILTER (WHERE behavior = 'buy') AS buys
FROM numbered
GROUP BY user_id, visit_no

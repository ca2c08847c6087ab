-- Walks through each user's logins, carrying the failure that opened the current watch.
WITH RECURSIVE attempts AS MATERIALIZED (
    SELECT
        *,
        login_state IS NOT DISTINCT FROM 'fail' AS failed,
        row_number() OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS step
    FROM login_events
    WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
),
walk AS (
    SELECT user_id, step, epoch_s, failed, seq AS watch_seq, epoch_s AS watch_s
    FROM attempts
    WHERE step = 1
    UNION ALL
    SELECT
        a.user_id,
        a.step,
        a.epoch_s,
        a.failed,
        CASE WHEN w.failed AND a.epoch_s <= w.watch_s + 2 THEN w.watch_seq ELSE a.seq END,
        CASE WHEN w.failed AND a.epoch_s <= w.watch_s + 2 THEN w.watch_s ELSE a.epoch_s END
    FROM walk AS w
    JOIN attempts AS a ON a.user_id = w.user_id AND a.step = w.step + 1
)
SELECT
    watch_seq AS seq,
    user_id,
    min(epoch_s) AS first_fail_s,
    max(epoch_s) AS last_fail_s,
    'login fail in 2s for ' || count(*) || ' times' AS warning_msg
FROM walk
GROUP BY watch_seq, user_id
HAVING bool_and(failed) AND count(*) >= 2

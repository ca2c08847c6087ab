-- Pairs, runs and bursts of failures among the logins that are at most three seconds late.
WITH RECURSIVE on_time AS (
    SELECT *, login_state IS NOT DISTINCT FROM 'fail' AS failed
    FROM login_events
    QUALIFY max(epoch_s) OVER (ORDER BY seq) <= epoch_s + 3 AND user_id IS NOT NULL
),
attempts AS MATERIALIZED (
    SELECT
        *,
        row_number() OVER in_order AS step,
        list_reverse(list(CASE WHEN failed THEN epoch_s END) OVER in_order) AS recent_s
    FROM on_time
    WINDOW in_order AS (PARTITION BY user_id ORDER BY epoch_s, seq ROWS 2 PRECEDING)
),
runs(pattern, n, span_s, warning_msg) AS (
    VALUES
        ('pair', 2, 2, 'login fail 2 times in 2s'),
        ('next', 2, 1, 'login fail 2 times'),
        ('run', 3, 4, 'login fail 3 times')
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
SELECT pattern, seq, user_id, recent_s[n] AS first_fail_s, epoch_s AS last_fail_s, warning_msg
FROM attempts JOIN runs ON list_count(recent_s[1:n]) = n AND epoch_s - recent_s[n] <= span_s
UNION ALL
SELECT
    'burst',
    watch_seq,
    user_id,
    min(epoch_s),
    max(epoch_s),
    'login fail in 2s for ' || count(*) || ' times'
FROM walk
GROUP BY watch_seq, user_id
HAVING bool_and(failed) AND count(*) >= 2

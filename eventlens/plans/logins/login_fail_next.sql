-- Two failures in a row, less than two seconds apart.
WITH runs AS (
    SELECT
        seq,
        user_id,
        min(epoch_s) OVER recent AS first_fail_s,
        epoch_s AS last_fail_s,
        count(*) FILTER (WHERE login_state = 'fail') OVER recent AS n_fails
    FROM login_events
    WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
    WINDOW recent AS (PARTITION BY user_id ORDER BY epoch_s, seq ROWS 1 PRECEDING)
)
SELECT seq, user_id, first_fail_s, last_fail_s, 'login fail 2 times' AS warning_msg
FROM runs
WHERE n_fails = 2 AND last_fail_s - first_fail_s < 2

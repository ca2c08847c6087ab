-- Three quick failures in a row among the logins at most three seconds behind.
WITH clocked AS (
    SELECT
        *,
        max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM login_events
),
runs AS (
    SELECT
        seq,
        user_id,
        min(epoch_s) OVER recent AS first_fail_s,
        epoch_s AS last_fail_s,
        count(*) FILTER (WHERE login_state = 'fail') OVER recent AS n_fails
    FROM clocked
    WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL AND coalesce(clock - epoch_s, 0) <= 3
    WINDOW recent AS (PARTITION BY user_id ORDER BY epoch_s, seq ROWS 2 PRECEDING)
)
SELECT seq, user_id, first_fail_s, last_fail_s, 'login fail 3 times' AS warning_msg
FROM runs
WHERE n_fails = 3 AND last_fail_s - first_fail_s < 5

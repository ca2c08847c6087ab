-- Successes that come straight after at least three failures in a row.
WITH attempts AS (
    SELECT
        *,
        count(*) FILTER (WHERE login_state IS DISTINCT FROM 'fail') OVER (
            PARTITION BY user_id ORDER BY epoch_s, seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS run_no,
        count(ip) FILTER (WHERE login_state = 'success') OVER (
            PARTITION BY user_id, ip ORDER BY epoch_s, seq
        ) > 1 AS known_ip
    FROM login_events
    WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
),
runs AS (
    SELECT user_id, run_no, count(*) AS n_fails, min(epoch_s) AS first_s, max(epoch_s) AS last_s
    FROM attempts
    WHERE login_state = 'fail'
    GROUP BY ALL
)
SELECT seq, user_id, ip, epoch_s, n_fails, first_s AS first_fail_s, known_ip
FROM attempts
JOIN runs USING (user_id, run_no)
WHERE login_state = 'success' AND n_fails >= 3 AND epoch_s - last_s < 5

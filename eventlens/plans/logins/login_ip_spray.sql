-- Addresses that fail on at least ten accounts in a sliding hour.
SELECT
    ip,
    (CAST(floor(epoch_s / 300) AS BIGINT) + k) * 300 AS window_end,
    count(DISTINCT user_id) AS n_users,
    count(*) AS n_fails
FROM login_events, range(1, 13) AS slides(k)
WHERE login_state = 'fail' AND user_id IS NOT NULL AND ip IS NOT NULL AND epoch_s IS NOT NULL
GROUP BY ALL
HAVING n_users >= 10

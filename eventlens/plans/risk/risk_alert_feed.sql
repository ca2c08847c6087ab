-- The click, login and order alerts together.
WITH dated AS (
    SELECT *, CAST(make_timestamp((epoch_s + 28800) * 1000000) AS DATE) AS day
    FROM ad_clicks
    WHERE epoch_s IS NOT NULL
),
numbered AS (
    SELECT
        *,
        CASE WHEN user_id IS NOT NULL AND ad_id IS NOT NULL
            THEN row_number() OVER (PARTITION BY user_id, ad_id, day ORDER BY epoch_s, seq)
        END AS click_no
    FROM dated
),
runs AS (
    SELECT
        seq,
        user_id,
        min(epoch_s) OVER recent AS first_fail_s,
        epoch_s AS last_fail_s,
        count(*) FILTER (WHERE login_state = 'fail') OVER recent AS n_fails
    FROM login_events
    WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
    WINDOW recent AS (PARTITION BY user_id ORDER BY epoch_s, seq ROWS 1 PRECEDING)
),
checks AS (
    SELECT
        *,
        EXISTS (
            SELECT 1 FROM order_events AS p
            WHERE p.order_id = c.order_id AND p.event_type = 'pay' AND p.epoch_s < c.epoch_s + 900
                AND (p.epoch_s > c.epoch_s OR p.epoch_s = c.epoch_s AND p.seq > c.seq)
        ) AS is_paid
    FROM order_events AS c
    WHERE event_type = 'create' AND order_id IS NOT NULL AND epoch_s IS NOT NULL
)
SELECT 'blacklist' AS kind, seq, user_id AS subject_id, epoch_s AS alert_s
FROM numbered
WHERE click_no = 101
UNION ALL
SELECT 'login-fail', seq, user_id, last_fail_s
FROM runs
WHERE n_fails = 2 AND last_fail_s - first_fail_s <= 2
UNION ALL
SELECT 'order-timeout', seq, order_id, epoch_s + 900 FROM checks WHERE NOT is_paid

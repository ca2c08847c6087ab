-- Each start and stop of an alert: what stands after an arrival against what stood before it.
WITH kth_clicks AS (
    SELECT
        user_id,
        ad_id,
        floor((epoch_s + 28800) / 86400) AS day,
        seq AS at_seq,
        list_sort(list({'epoch_s': epoch_s, 'seq': seq}) OVER so_far)[101] AS kth
    FROM ad_clicks
    WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND epoch_s IS NOT NULL
    WINDOW so_far AS (PARTITION BY user_id, ad_id, floor((epoch_s + 28800) / 86400) ORDER BY seq)
),
click_turns AS (
    SELECT *, lag(kth) OVER (PARTITION BY user_id, ad_id, day ORDER BY at_seq) AS old
    FROM kth_clicks
    QUALIFY kth IS DISTINCT FROM old
),
-- A failure is looked at again whenever a row of its user arrives for the two seconds before it.
login_looks AS (
    SELECT f.seq, f.user_id, f.epoch_s, greatest(f.seq, p.seq) AS at_seq,
        max({'epoch_s': p.epoch_s, 'seq': p.seq, 'state': coalesce(p.login_state, '')}) AS nearest
    FROM login_events AS f
    JOIN login_events AS p ON p.user_id = f.user_id AND p.epoch_s >= f.epoch_s - 2
        AND (p.epoch_s < f.epoch_s OR p.epoch_s = f.epoch_s AND p.seq < f.seq)
    WHERE f.login_state = 'fail'
    GROUP BY ALL
),
login_states AS (
    SELECT *, (max(nearest) OVER (PARTITION BY seq ORDER BY at_seq)).state = 'fail' AS stands
    FROM login_looks
),
known_orders AS (SELECT * FROM order_events WHERE order_id IS NOT NULL AND epoch_s IS NOT NULL),
reached AS (
    SELECT epoch_s, min(min(seq)) OVER (ORDER BY epoch_s DESC) AS due_at
    FROM known_orders
    GROUP BY epoch_s
),
creates AS (
    SELECT
        c.*,
        due_at,
        (
            SELECT min(p.seq) FROM known_orders AS p
            WHERE p.order_id = c.order_id AND p.event_type = 'pay' AND p.epoch_s < c.epoch_s + 900
                AND (p.epoch_s > c.epoch_s OR p.epoch_s = c.epoch_s AND p.seq > c.seq)
        ) AS paid_at
    FROM known_orders AS c ASOF LEFT JOIN reached AS r ON c.epoch_s + 900 <= r.epoch_s
    WHERE event_type = 'create'
),
timeouts AS (
    SELECT *, CASE WHEN due_at IS NOT NULL THEN greatest(seq, due_at) END AS raised_at
    FROM creates
    WHERE paid_at IS NULL OR raised_at < paid_at
)
SELECT 'blacklist' AS kind, kth.seq, at_seq, true AS is_add, user_id AS subject_id,
    kth.epoch_s AS alert_s
FROM click_turns
UNION ALL
SELECT 'blacklist', old.seq, at_seq, false, user_id, old.epoch_s
FROM click_turns
WHERE old IS NOT NULL
UNION ALL
SELECT 'login-fail', seq, at_seq, stands, user_id, epoch_s
FROM login_states
QUALIFY stands <> lag(stands, 1, false) OVER (PARTITION BY seq ORDER BY at_seq)
UNION ALL
SELECT 'order-timeout', seq, raised_at, true, order_id, epoch_s + 900 FROM timeouts
UNION ALL
SELECT 'order-timeout', seq, paid_at, false, order_id, epoch_s + 900
FROM timeouts
WHERE paid_at IS NOT NULL

-- For each create, whether a pay follows in less than 15 minutes.
WITH checks AS (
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
SELECT
    seq,
    order_id,
    CASE WHEN is_paid THEN 'payed' ELSE 'timeout ' || (epoch_s + 900) * 1000 END AS result_state
FROM checks

-- Each order's outcome, from its earliest create and earliest pay.
WITH milestones AS (
    SELECT
        order_id,
        min(epoch_s) FILTER (WHERE event_type = 'create') AS create_s,
        min(epoch_s) FILTER (WHERE event_type = 'pay') AS pay_s
    FROM order_events
    WHERE order_id IS NOT NULL AND epoch_s IS NOT NULL AND event_type IN ('create', 'pay')
    GROUP BY order_id
)
SELECT
    order_id,
    create_s,
    pay_s,
    CASE
        WHEN pay_s IS NULL THEN 'timeout'
        WHEN create_s IS NULL THEN 'payed but not found created log'
        WHEN pay_s < create_s + 900 THEN 'payed successfully'
        ELSE 'payed but already timeout'
    END AS result_state
FROM milestones

-- Each created order with its first pay and that pay's first receipt.
WITH milestones AS (
    SELECT
        order_id,
        min(epoch_s) FILTER (WHERE event_type = 'create') AS create_s,
        min(epoch_s) FILTER (WHERE event_type = 'pay') AS pay_s
    FROM order_events
    WHERE order_id IS NOT NULL AND epoch_s IS NOT NULL AND event_type IN ('create', 'pay')
    GROUP BY order_id
),
first_pays AS (
    SELECT order_id, nullif(tx_id, '') AS tx_id
    FROM order_events
    WHERE event_type = 'pay' AND epoch_s IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY epoch_s, seq) = 1
)
SELECT
    order_id,
    create_s,
    pay_s,
    p.tx_id,
    r.epoch_s AS receipt_s,
    r.pay_channel,
    CASE
        WHEN pay_s IS NULL THEN 'unpaid'
        WHEN r.seq IS NULL THEN 'no receipt'
        WHEN pay_s >= create_s + 900 THEN 'settled late'
        ELSE 'settled'
    END AS status
FROM milestones
LEFT JOIN first_pays AS p USING (order_id)
LEFT JOIN receipt_events AS r ON r.tx_id = p.tx_id AND r.epoch_s BETWEEN pay_s - 3 AND pay_s + 5
WHERE create_s IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY r.epoch_s, r.seq) = 1

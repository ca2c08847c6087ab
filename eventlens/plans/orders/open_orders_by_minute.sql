-- The number of orders waiting for payment at each full minute.
WITH milestones AS (
    SELECT
        order_id,
        min(epoch_s) FILTER (WHERE event_type = 'create') AS create_s,
        min(epoch_s) FILTER (WHERE event_type = 'pay') AS pay_s
    FROM order_events
    WHERE order_id IS NOT NULL AND epoch_s IS NOT NULL AND event_type IN ('create', 'pay')
    GROUP BY order_id
)
SELECT (CAST(floor(create_s / 60) AS BIGINT) + k) * 60 AS minute_s, count(*) AS open_orders
FROM milestones, range(0, 16) AS steps(k)
WHERE create_s <= minute_s AND minute_s < create_s + 900 AND (pay_s IS NULL OR pay_s > minute_s)
GROUP BY ALL

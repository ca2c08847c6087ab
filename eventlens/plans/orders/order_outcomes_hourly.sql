-- Orders paid in time, late and never, per hour of creation.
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
    (CAST(floor(create_s / 3600) AS BIGINT) + 1) * 3600 AS window_end,
    count(*) AS n_orders,
    count(*) FILTER (WHERE pay_s < create_s + 900) AS paid_in_time,
    count(*) FILTER (WHERE pay_s >= create_s + 900) AS paid_late,
    count(*) FILTER (WHERE pay_s IS NULL) AS unpaid,
    (paid_late + unpaid) / n_orders AS timeout_rate
FROM milestones
WHERE create_s IS NOT NULL
GROUP BY window_end

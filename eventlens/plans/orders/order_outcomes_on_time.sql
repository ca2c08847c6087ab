-- Walks through each order's creates and pays that are at most a minute late.
WITH RECURSIVE on_time AS (
    SELECT * FROM order_events QUALIFY max(epoch_s) OVER (ORDER BY seq) <= epoch_s + 60
),
steps AS MATERIALIZED (
    SELECT
        *,
        event_type = 'create' AS waits,
        row_number() OVER (PARTITION BY order_id ORDER BY epoch_s, event_type, seq) AS step
    FROM on_time
    WHERE order_id IS NOT NULL AND epoch_s IS NOT NULL AND event_type IN ('create', 'pay')
),
walk AS (
    SELECT order_id, step, seq, epoch_s, waits, seq AS wait_seq, epoch_s AS wait_s
    FROM steps
    WHERE step = 1
    UNION ALL
    SELECT
        s.order_id,
        s.step,
        s.seq,
        s.epoch_s,
        s.waits,
        CASE WHEN w.waits AND s.epoch_s <= w.wait_s + 900 THEN w.wait_seq ELSE s.seq END,
        CASE WHEN w.waits AND s.epoch_s <= w.wait_s + 900 THEN w.wait_s ELSE s.epoch_s END
    FROM walk AS w
    JOIN steps AS s ON s.order_id = w.order_id AND s.step = w.step + 1
)
SELECT
    seq,
    order_id,
    epoch_s AS decided_s,
    CASE
        WHEN wait_seq = seq THEN 'payed but not found created log'
        WHEN epoch_s < wait_s + 900 THEN 'payed successfully'
        ELSE 'payed but already timeout'
    END AS result_state
FROM walk
WHERE NOT waits
UNION ALL
SELECT wait_seq, order_id, wait_s + 900, 'timeout'
FROM walk
GROUP BY wait_seq, order_id, wait_s
HAVING bool_and(waits)

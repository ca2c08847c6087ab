-- Payments without any receipt in time.
SELECT seq, order_id, event_type, tx_id, epoch_s
FROM order_events AS p
WHERE tx_id <> '' AND epoch_s IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM receipt_events AS r
    WHERE r.tx_id = p.tx_id AND r.epoch_s - p.epoch_s BETWEEN -3 AND 5
)

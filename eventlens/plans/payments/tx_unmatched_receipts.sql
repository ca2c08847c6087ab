-- Receipts without any payment in time.
SELECT seq, tx_id, pay_channel, epoch_s
FROM receipt_events AS r
WHERE epoch_s IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM order_events AS p
    WHERE p.tx_id = r.tx_id AND p.tx_id <> '' AND r.epoch_s - p.epoch_s BETWEEN -3 AND 5
)

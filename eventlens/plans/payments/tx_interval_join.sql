-- Every payment and receipt that share an id and lie close in time.
SELECT
    p.tx_id,
    p.seq AS pay_seq,
    p.order_id,
    p.event_type,
    p.epoch_s AS pay_s,
    r.seq AS receipt_seq,
    r.pay_channel,
    r.epoch_s AS receipt_s
FROM order_events AS p
JOIN receipt_events AS r ON r.tx_id = p.tx_id AND r.epoch_s - p.epoch_s BETWEEN -3 AND 5
WHERE p.tx_id <> ''

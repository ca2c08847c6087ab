-- Orders paid under several ids, and ids under which several orders were paid.
SELECT
    order_id,
    tx_id,
    min(epoch_s) AS first_pay_s,
    count(*) OVER (PARTITION BY order_id) AS txs_of_order,
    count(*) OVER (PARTITION BY tx_id) AS orders_of_tx
FROM order_events
WHERE event_type = 'pay' AND order_id IS NOT NULL AND tx_id <> ''
GROUP BY order_id, tx_id
QUALIFY txs_of_order > 1 OR orders_of_tx > 1

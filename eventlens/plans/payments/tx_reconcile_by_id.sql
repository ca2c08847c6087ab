-- Payments against receipts per transaction id, at any distance in time.
WITH pays AS (
    SELECT tx_id, count(*) AS n, min(epoch_s) AS first_pay_s FROM order_events GROUP BY tx_id
),
receipts AS (
    SELECT tx_id, count(*) AS n, min(epoch_s) AS first_receipt_s FROM receipt_events GROUP BY tx_id
)
SELECT
    tx_id,
    coalesce(pays.n, 0) AS n_pays,
    coalesce(receipts.n, 0) AS n_receipts,
    first_pay_s,
    first_receipt_s,
    CASE
        WHEN n_receipts = 0 THEN 'no receipt'
        WHEN n_pays = 0 THEN 'no payment'
        WHEN n_pays = n_receipts THEN 'matched'
        ELSE 'count differs'
    END AS status
FROM pays
FULL JOIN receipts USING (tx_id)
WHERE tx_id <> ''

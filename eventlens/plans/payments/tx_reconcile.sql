-- Walks through each transaction's rows, pairing a row with the one before if that is free.
WITH RECURSIVE both_sides AS (
    SELECT tx_id, epoch_s, seq, seq AS pay_seq, order_id, epoch_s AS pay_s
    FROM order_events
    WHERE tx_id <> ''
    UNION ALL BY NAME
    SELECT tx_id, epoch_s, seq, seq AS receipt_seq, pay_channel, epoch_s AS receipt_s
    FROM receipt_events
),
steps AS MATERIALIZED (
    SELECT
        *,
        row_number() OVER in_order AS step,
        coalesce(receipt_s - lag(pay_s) OVER in_order, lag(receipt_s) OVER in_order - pay_s)
            BETWEEN -3 AND 5 AS fits_last
    FROM both_sides
    WHERE epoch_s IS NOT NULL
    WINDOW in_order AS (PARTITION BY tx_id ORDER BY epoch_s, pay_seq IS NULL, seq)
),
walk AS (
    SELECT tx_id, step, step AS result_no FROM steps WHERE fits_last IS NOT TRUE
    UNION ALL
    SELECT s.tx_id, s.step, CASE WHEN w.result_no = w.step THEN w.step ELSE s.step END
    FROM walk AS w
    JOIN steps AS s ON s.tx_id = w.tx_id AND s.step = w.step + 1 AND s.fits_last
)
SELECT
    CASE
        WHEN count(*) = 2 THEN 'matched-pays'
        WHEN count(pay_seq) = 1 THEN 'unmatched-pays'
        ELSE 'unmatched-receipts'
    END AS status,
    s.tx_id,
    max(pay_seq) AS pay_seq,
    max(order_id) AS order_id,
    max(pay_s) AS pay_s,
    max(receipt_seq) AS receipt_seq,
    max(pay_channel) AS pay_channel,
    max(receipt_s) AS receipt_s
FROM steps AS s
JOIN walk AS w ON w.tx_id IS NOT DISTINCT FROM s.tx_id AND w.step = s.step
GROUP BY s.tx_id, w.result_no

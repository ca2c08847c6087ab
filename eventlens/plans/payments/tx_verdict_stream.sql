-- Sets late and timeless rows aside, then walks through each transaction's other rows.
WITH RECURSIVE both_sides AS (
    SELECT 'pay' AS side, seq, tx_id, epoch_s, 5 AS wait_s FROM order_events
    UNION ALL
    SELECT 'receipt', seq, tx_id, epoch_s, 3 FROM receipt_events
),
judged AS MATERIALIZED (
    SELECT
        *,
        CASE
            WHEN epoch_s IS NULL THEN 'no time'
            WHEN max(epoch_s) OVER (PARTITION BY side ORDER BY seq) > epoch_s + wait_s THEN 'late'
        END AS fault
    FROM both_sides
    QUALIFY side = 'receipt' OR tx_id <> ''
),
steps AS MATERIALIZED (
    SELECT
        *,
        row_number() OVER in_order AS step,
        lag(seq) OVER in_order AS last_seq,
        lag(side) OVER in_order <> side
            AND epoch_s <= lag(epoch_s + wait_s) OVER in_order AS fits_last
    FROM judged
    WHERE fault IS NULL
    WINDOW in_order AS (PARTITION BY tx_id ORDER BY epoch_s, side, seq)
),
walk AS (
    SELECT tx_id, step, false AS takes_last FROM steps WHERE fits_last IS NOT TRUE
    UNION ALL
    SELECT s.tx_id, s.step, NOT w.takes_last
    FROM walk AS w
    JOIN steps AS s ON s.tx_id = w.tx_id AND s.step = w.step + 1 AND s.fits_last
),
partners AS (
    SELECT tx_id, unnest([step - 1, step]) AS step, unnest([seq, last_seq]) AS partner_seq
    FROM steps JOIN walk USING (tx_id, step)
    WHERE takes_last
)
SELECT
    side,
    seq,
    tx_id,
    epoch_s,
    if(partner_seq IS NULL, 'unmatched-' || side || 's', 'matched-pays') AS status,
    partner_seq
FROM steps LEFT JOIN partners USING (tx_id, step)
UNION ALL
SELECT side, seq, tx_id, epoch_s, fault, NULL FROM judged WHERE fault IS NOT NULL

-- Close payments and receipts, from raw lines.
WITH pays AS (
    SELECT
        seq,
        try_cast(regexp_extract(f[1], '^[+-]?[0-9]+$') AS BIGINT) AS order_id,
        nullif(f[3], '') AS tx_id,
        try_cast(regexp_extract(f[4], '^[+-]?[0-9]+$') AS BIGINT) AS epoch_s
    FROM (SELECT seq, string_split(line, ',') AS f FROM log_lines WHERE feed = 'orders')
),
receipts AS (
    SELECT
        seq,
        nullif(f[1], '') AS tx_id,
        nullif(f[2], '') AS pay_channel,
        try_cast(regexp_extract(f[3], '^[+-]?[0-9]+$') AS BIGINT) AS epoch_s
    FROM (SELECT seq, string_split(line, ',') AS f FROM log_lines WHERE feed = 'receipts')
)
SELECT
    p.tx_id,
    p.seq AS pay_seq,
    p.order_id,
    p.epoch_s AS pay_s,
    r.seq AS receipt_seq,
    r.pay_channel,
    r.epoch_s AS receipt_s
FROM pays AS p
JOIN receipts AS r ON r.tx_id = p.tx_id AND CAST(r.epoch_s AS HUGEINT) - p.epoch_s BETWEEN -3 AND 5
WHERE p.order_id IS NOT NULL

-- The usable lines of the receipts feed as typed rows.
WITH parsed AS (
    SELECT
        seq,
        nullif(f[1], '') AS tx_id,
        nullif(f[2], '') AS pay_channel,
        try_cast(regexp_extract(f[3], '^[+-]?[0-9]+$') AS BIGINT) AS epoch_s
    FROM (SELECT seq, string_split(line, ',') AS f FROM log_lines WHERE feed = 'receipts')
)
SELECT * FROM parsed
WHERE epoch_s IS NOT NULL

-- The usable lines of the orders feed as typed rows.
WITH parsed AS (
    SELECT
        seq,
        try_cast(regexp_extract(f[1], '^[+-]?[0-9]+$') AS BIGINT) AS order_id,
        nullif(f[2], '') AS event_type,
        nullif(f[3], '') AS tx_id,
        try_cast(regexp_extract(f[4], '^[+-]?[0-9]+$') AS BIGINT) AS epoch_s
    FROM (SELECT seq, string_split(line, ',') AS f FROM log_lines WHERE feed = 'orders')
)
SELECT * FROM parsed
WHERE order_id IS NOT NULL AND epoch_s IS NOT NULL

-- How far receipts lie from the nearest payment with their id, per pay channel.
WITH lags AS (
    SELECT r.pay_channel, r.epoch_s - p.epoch_s AS lag_s
    FROM receipt_events AS r
    LEFT JOIN (SELECT * FROM order_events WHERE tx_id <> '') AS p USING (tx_id)
    WHERE r.epoch_s IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY r.seq ORDER BY abs(lag_s) NULLS LAST, p.epoch_s) = 1
)
SELECT
    pay_channel,
    count(*) AS n_receipts,
    count(*) FILTER (WHERE lag_s IS NULL) AS no_payment,
    count(*) FILTER (WHERE lag_s < -3) AS too_early,
    count(*) FILTER (WHERE lag_s BETWEEN -3 AND 5) AS in_range,
    count(*) FILTER (WHERE lag_s > 5) AS too_late,
    list(lag_s ORDER BY lag_s NULLS LAST)[(count(lag_s) + 1) // 2] AS median_lag_s,
    max(lag_s) AS max_lag_s
FROM lags
GROUP BY pay_channel

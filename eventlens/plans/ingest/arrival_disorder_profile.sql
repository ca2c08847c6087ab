-- How far the rows of each log lie behind the highest time before them.
WITH logs(log_name, seq, epoch_s) AS (
    SELECT 'behavior_events', seq, epoch_s FROM behavior_events
    UNION ALL SELECT 'access_events', seq, epoch_s FROM access_events
    UNION ALL SELECT 'ad_clicks', seq, epoch_s FROM ad_clicks
    UNION ALL SELECT 'login_events', seq, epoch_s FROM login_events
    UNION ALL SELECT 'order_events', seq, epoch_s FROM order_events
    UNION ALL SELECT 'receipt_events', seq, epoch_s FROM receipt_events
),
lags AS (
    SELECT log_name, max(epoch_s) OVER (PARTITION BY log_name ORDER BY seq) - epoch_s AS lag_s
    FROM logs
    WHERE epoch_s IS NOT NULL
)
SELECT
    log_name,
    count(*) AS n_rows,
    count(*) FILTER (WHERE lag_s > 0) AS n_behind,
    count(*) FILTER (WHERE lag_s > 1) AS n_over_1s,
    count(*) FILTER (WHERE lag_s > 3) AS n_over_3s,
    count(*) FILTER (WHERE lag_s > 61) AS n_over_61s,
    max(lag_s) AS max_lag_s
FROM lags
GROUP BY log_name

-- Headline figures of all six logs per hour.
WITH events AS (
    SELECT 'behavior' AS log, epoch_s, lower(behavior) AS code, user_id FROM behavior_events
    UNION ALL
    SELECT 'marketing', CAST(floor(epoch_ms / 1000) AS BIGINT), behavior, NULL FROM marketing_events
    UNION ALL
    SELECT 'ads', epoch_s, NULL, NULL FROM ad_clicks
    UNION ALL
    SELECT 'logins', epoch_s, login_state, NULL FROM login_events
    UNION ALL
    SELECT 'orders', epoch_s, event_type, NULL FROM order_events
    UNION ALL
    SELECT 'receipts', epoch_s, NULL, NULL FROM receipt_events
)
SELECT
    (CAST(floor(epoch_s / 3600) AS BIGINT) + 1) * 3600 AS window_end,
    count(*) FILTER (WHERE log = 'behavior' AND code = 'pv') AS page_views,
    count(DISTINCT user_id) FILTER (WHERE log = 'behavior' AND code = 'pv') AS visitors,
    count(*) FILTER (WHERE log = 'marketing' AND code = 'INSTALL') AS installs,
    count(*) FILTER (WHERE log = 'ads') AS n_ad_clicks,
    count(*) FILTER (WHERE log = 'logins' AND code = 'fail') AS failed_logins,
    count(*) FILTER (WHERE log = 'orders' AND code = 'create') AS creates,
    count(*) FILTER (WHERE log = 'receipts') AS receipts
FROM events
WHERE epoch_s IS NOT NULL
GROUP BY ALL

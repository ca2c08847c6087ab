-- Users with capped ads or login alerts on a day, and their buys that day.
WITH dated AS (
    SELECT *, CAST(make_timestamp((epoch_s + 28800) * 1000000) AS DATE) AS day
    FROM ad_clicks
    WHERE epoch_s IS NOT NULL
),
numbered AS (
    SELECT
        *,
        CASE WHEN user_id IS NOT NULL AND ad_id IS NOT NULL
            THEN row_number() OVER (PARTITION BY user_id, ad_id, day ORDER BY epoch_s, seq)
        END AS click_no
    FROM dated
),
runs AS (
    SELECT
        seq,
        user_id,
        min(epoch_s) OVER recent AS first_fail_s,
        epoch_s AS last_fail_s,
        count(*) FILTER (WHERE login_state = 'fail') OVER recent AS n_fails
    FROM login_events
    WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
    WINDOW recent AS (PARTITION BY user_id ORDER BY epoch_s, seq ROWS 1 PRECEDING)
),
findings AS (
    SELECT 'cap' AS kind, user_id, epoch_s FROM numbered WHERE click_no = 101
    UNION ALL
    SELECT 'login', user_id, last_fail_s FROM runs
    WHERE n_fails = 2 AND last_fail_s - first_fail_s <= 2
    UNION ALL
    SELECT 'buy', user_id, epoch_s FROM behavior_events WHERE behavior = 'buy'
)
SELECT
    user_id,
    CAST(make_timestamp((epoch_s + 28800) * 1000000) AS DATE) AS day,
    count(*) FILTER (WHERE kind = 'cap') AS capped_ads,
    count(*) FILTER (WHERE kind = 'login') AS login_alerts,
    count(*) FILTER (WHERE kind = 'buy') AS buys
FROM findings
GROUP BY ALL
HAVING capped_ads + login_alerts > 0

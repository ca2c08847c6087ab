-- Billable and dropped clicks per ad and day.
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
)
SELECT
    ad_id,
    day,
    count(*) AS n_clicks,
    count(*) FILTER (WHERE click_no IS NULL OR click_no <= 100) AS billable,
    count(*) FILTER (WHERE click_no > 100) AS dropped,
    count(*) FILTER (WHERE click_no = 101) AS blacklisted_users
FROM numbered
WHERE ad_id IS NOT NULL
GROUP BY ALL

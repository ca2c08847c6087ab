-- Clicks per day and province if going past the cap shut a user out of all ads.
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
judged AS (
    SELECT
        *,
        bool_or(click_no > 100) OVER (PARTITION BY user_id, day ORDER BY epoch_s, seq) AS is_blocked
    FROM numbered
)
SELECT
    day,
    province,
    count(*) FILTER (WHERE is_blocked IS NOT TRUE) AS passed,
    count(*) FILTER (WHERE is_blocked) AS blocked
FROM judged
GROUP BY ALL

-- A warning at the first click past the daily cap.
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
SELECT user_id, ad_id, day, seq, epoch_s, 'click over 100times.' AS warning_msg
FROM numbered
WHERE click_no = 101

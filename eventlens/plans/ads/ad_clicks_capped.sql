-- Ad clicks per province and sliding hour, without those past the daily cap.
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
SELECT province, (CAST(floor(epoch_s / 300) AS BIGINT) + k) * 300 AS window_end, count(*) AS cnt
FROM numbered, range(1, 13) AS slides(k)
WHERE click_no IS NULL OR click_no <= 100
GROUP BY ALL

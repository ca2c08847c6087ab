-- Each province's top five ads by distinct clickers.
WITH interests AS (
    SELECT province, ad_id, count(DISTINCT user_id) AS clickers
    FROM ad_clicks
    WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND province IS NOT NULL
    GROUP BY ALL
)
SELECT
    province,
    row_number() OVER (PARTITION BY province ORDER BY clickers DESC, ad_id) AS row_num,
    ad_id,
    clickers,
    clickers / sum(clickers) OVER (PARTITION BY province) AS share,
    share / (sum(clickers) OVER (PARTITION BY ad_id) / sum(clickers) OVER ()) AS lift
FROM interests
QUALIFY row_num <= 5

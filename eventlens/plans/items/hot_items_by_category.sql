-- The five most viewed items per category and sliding hour.
WITH counts AS (
    SELECT
        category_id,
        item_id,
        (CAST(floor(epoch_s / 300) AS BIGINT) + k) * 300 AS window_end,
        count(*) AS cnt
    FROM behavior_events, range(1, 13) AS slides(k)
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND epoch_s IS NOT NULL
        AND category_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    window_end,
    category_id,
    row_number() OVER (PARTITION BY window_end, category_id ORDER BY cnt DESC, item_id) AS row_num,
    item_id,
    cnt
FROM counts
QUALIFY row_num <= 5

-- The five items of each hour whose views rose most against the hour before.
WITH hourly AS (
    SELECT
        item_id,
        (CAST(floor(epoch_s / 3600) AS BIGINT) + 1) * 3600 AS window_end,
        count(*) AS cnt
    FROM behavior_events
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND epoch_s IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT h.*, coalesce(p.cnt, 0) AS prev_cnt
    FROM hourly AS h
    LEFT JOIN hourly AS p ON p.item_id = h.item_id AND p.window_end = h.window_end - 3600
)
SELECT
    window_end,
    row_number() OVER (PARTITION BY window_end ORDER BY cnt - prev_cnt DESC, item_id) AS row_num,
    item_id,
    cnt,
    prev_cnt
FROM compared
WHERE cnt > prev_cnt
QUALIFY row_num <= 5

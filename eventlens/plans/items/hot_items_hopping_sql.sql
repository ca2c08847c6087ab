-- The five most viewed items per sliding hour.
WITH counts AS (
    SELECT item_id, (CAST(floor(epoch_s / 300) AS BIGINT) + k) * 300 AS window_end, count(*) AS cnt
    FROM behavior_events, range(1, 13) AS slides(k)
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND epoch_s IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS row_num
    FROM counts
    QUALIFY row_num <= 5
)
SELECT item_id, cnt, window_end, row_num FROM ranked

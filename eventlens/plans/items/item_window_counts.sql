-- The views of every item per sliding hour.
WITH counts AS (
    SELECT item_id, (CAST(floor(epoch_s / 300) AS BIGINT) + k) * 300 AS window_end, count(*) AS cnt
    FROM behavior_events, range(1, 13) AS slides(k)
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND epoch_s IS NOT NULL
    GROUP BY ALL
)
SELECT item_id, window_end, cnt FROM counts

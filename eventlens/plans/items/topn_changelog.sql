-- What each window adds to and withdraws from the ranking of the window before.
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
),
present AS (SELECT window_end, row_num, item_id, cnt FROM ranked),
earlier AS (SELECT window_end + 300 AS window_end, row_num, item_id, cnt FROM ranked)
SELECT window_end, true AS is_add, row_num, item_id, cnt
FROM (SELECT * FROM present EXCEPT SELECT * FROM earlier)
UNION ALL
SELECT window_end, false, row_num, item_id, cnt
FROM (SELECT * FROM earlier EXCEPT SELECT * FROM present)

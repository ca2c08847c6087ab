-- The five most viewed items per sliding hour, by the views that came before the window closed.
WITH clocked AS (
    SELECT
        *,
        max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM behavior_events
),
placed AS (
    SELECT item_id, (CAST(floor(epoch_s / 300) AS BIGINT) + k) * 300 AS window_end
    FROM clocked, range(1, 13) AS slides(k)
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND epoch_s IS NOT NULL
        AND (clock IS NULL OR clock < window_end)
),
counts AS (SELECT item_id, window_end, count(*) AS cnt FROM placed GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS row_num
    FROM counts
    QUALIFY row_num <= 5
)
SELECT window_end, row_num, item_id, cnt FROM ranked

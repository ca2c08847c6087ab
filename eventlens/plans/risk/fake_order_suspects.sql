-- Users with at least three buys of an item in a day before any view of it.
SELECT
    user_id,
    item_id,
    CAST(make_timestamp((epoch_s + 28800) * 1000000) AS DATE) AS day,
    count(*) AS blind_buys,
    min(epoch_s) AS first_s,
    max(epoch_s) AS last_s
FROM behavior_events AS b
WHERE behavior = 'buy' AND user_id IS NOT NULL AND item_id IS NOT NULL AND epoch_s IS NOT NULL
    AND NOT EXISTS (
        SELECT 1 FROM behavior_events AS v
        WHERE v.user_id = b.user_id AND v.item_id = b.item_id AND v.behavior = 'pv'
            AND v.epoch_s <= b.epoch_s
    )
GROUP BY ALL
HAVING count(*) >= 3

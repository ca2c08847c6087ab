-- Cart additions that no buy of the item follows within a day.
WITH known AS (
    SELECT * FROM behavior_events
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND epoch_s IS NOT NULL
)
SELECT
    seq,
    user_id,
    item_id,
    epoch_s,
    epoch_s + 86400 <= (SELECT max(epoch_s) FROM known) AS expired
FROM known AS c
WHERE behavior = 'cart' AND NOT EXISTS (
    SELECT 1 FROM known AS b
    WHERE b.user_id = c.user_id AND b.item_id = c.item_id AND b.behavior = 'buy'
        AND (b.epoch_s > c.epoch_s OR b.epoch_s = c.epoch_s AND b.seq > c.seq)
        AND b.epoch_s < c.epoch_s + 86400
)

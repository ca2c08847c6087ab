-- Each behavior event once.
SELECT DISTINCT user_id, item_id, category_id, behavior, epoch_s
FROM behavior_events
WHERE epoch_s IS NOT NULL

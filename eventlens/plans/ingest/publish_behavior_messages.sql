-- The behavior events that can be written as a line, as messages.
SELECT
    seq,
    'hotitems' AS topic,
    concat(user_id, ',', item_id, ',', category_id, ',', behavior, ',', epoch_s) AS line
FROM behavior_events
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
    AND epoch_s IS NOT NULL AND NOT regexp_matches(coalesce(behavior, ''), '[,\r\n]')

-- For each item, the five other items with the most buyers in common.
WITH bought AS (
    SELECT DISTINCT user_id, item_id FROM behavior_events WHERE behavior = 'buy'
)
SELECT
    a.item_id,
    row_number() OVER (PARTITION BY a.item_id ORDER BY count(*) DESC, b.item_id) AS row_num,
    b.item_id AS other_item_id,
    count(*) AS buyers
FROM bought AS a
JOIN bought AS b ON b.user_id = a.user_id AND b.item_id <> a.item_id
GROUP BY a.item_id, b.item_id
QUALIFY row_num <= 5

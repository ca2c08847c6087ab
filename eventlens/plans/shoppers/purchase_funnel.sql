-- Per category, the journeys with a view, then a cart or favourite, then a buy.
WITH steps AS (
    SELECT *, bool_or(behavior = 'pv') OVER journey AS is_viewed
    FROM behavior_events
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
        AND epoch_s IS NOT NULL
    WINDOW journey AS (PARTITION BY user_id, item_id, category_id ORDER BY epoch_s, seq)
),
since_view AS (
    SELECT *, bool_or(behavior IN ('cart', 'fav')) OVER journey AS is_marked
    FROM steps
    WHERE is_viewed
    WINDOW journey AS (PARTITION BY user_id, item_id, category_id ORDER BY epoch_s, seq)
)
SELECT
    category_id,
    count(DISTINCT (user_id, item_id)) AS viewed,
    count(DISTINCT (user_id, item_id)) FILTER (WHERE is_marked) AS marked,
    count(DISTINCT (user_id, item_id)) FILTER (WHERE is_marked AND behavior = 'buy') AS bought
FROM since_view
GROUP BY category_id

-- Each shopper's activity counts and favourite category.
WITH known AS (
    SELECT * FROM behavior_events WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
),
favourites AS (
    SELECT user_id, category_id AS top_category_id
    FROM known
    WHERE category_id IS NOT NULL
    GROUP BY user_id, category_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category_id) = 1
)
SELECT
    user_id,
    count(*) FILTER (WHERE behavior = 'pv') AS views,
    count(*) FILTER (WHERE behavior = 'cart') AS carts,
    count(*) FILTER (WHERE behavior = 'fav') AS favs,
    count(*) FILTER (WHERE behavior = 'buy') AS buys,
    min(epoch_s) AS first_s,
    max(epoch_s) AS last_s,
    count(DISTINCT floor((epoch_s + 28800) / 86400)) AS active_days,
    count(DISTINCT item_id) AS n_items,
    top_category_id
FROM known
LEFT JOIN favourites USING (user_id)
GROUP BY user_id, top_category_id

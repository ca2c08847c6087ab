-- Action counts per item and day.
SELECT
    item_id,
    CAST(make_timestamp((epoch_s + 28800) * 1000000) AS DATE) AS day,
    count(*) FILTER (WHERE behavior = 'pv') AS views,
    count(*) FILTER (WHERE behavior = 'cart') AS carts,
    count(*) FILTER (WHERE behavior = 'fav') AS favs,
    count(*) FILTER (WHERE behavior = 'buy') AS buys,
    max(epoch_s) AS last_s
FROM behavior_events
WHERE item_id IS NOT NULL AND epoch_s IS NOT NULL
GROUP BY ALL

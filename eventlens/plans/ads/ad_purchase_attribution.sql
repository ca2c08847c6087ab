-- Each purchase with the ad that its buyer last clicked in the hour before.
SELECT
    b.seq,
    b.user_id,
    b.item_id,
    b.epoch_s,
    c.seq AS click_seq,
    c.ad_id,
    b.epoch_s - c.epoch_s AS delay_s
FROM behavior_events AS b
LEFT JOIN (SELECT * FROM ad_clicks WHERE ad_id IS NOT NULL) AS c
    ON c.user_id = b.user_id AND c.epoch_s BETWEEN b.epoch_s - 3600 AND b.epoch_s
WHERE b.behavior = 'buy' AND b.user_id IS NOT NULL AND b.epoch_s IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY b.seq ORDER BY c.epoch_s DESC, c.seq DESC) = 1

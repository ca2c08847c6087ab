-- Installers, buyers and buys per channel of a user's first install.
WITH installs AS (
    SELECT user_id, channel, epoch_ms
    FROM marketing_events
    WHERE user_id IS NOT NULL AND epoch_ms IS NOT NULL
        AND translate(behavior, 'instal', 'INSTAL') = 'INSTALL'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY epoch_ms, channel NULLS LAST) = 1
)
SELECT
    channel,
    count(DISTINCT i.user_id) AS installers,
    count(DISTINCT b.user_id) AS buyers,
    count(b.user_id) AS buys
FROM installs AS i
LEFT JOIN (SELECT * FROM behavior_events WHERE behavior = 'buy') AS b
    ON b.user_id = i.user_id AND b.epoch_s * 1000 >= i.epoch_ms
GROUP BY channel

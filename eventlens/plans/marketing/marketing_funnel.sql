-- Distinct users at each promotion step, per channel and over all channels.
WITH steps AS (
    SELECT
        is_total,
        CASE WHEN is_total THEN 'total' ELSE channel END AS channel,
        user_id,
        translate(behavior, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS step
    FROM marketing_events, (VALUES (false), (true)) AS levels(is_total)
    WHERE user_id IS NOT NULL
)
SELECT
    is_total,
    channel,
    count(DISTINCT user_id) FILTER (WHERE step = 'CLICK') AS clickers,
    count(DISTINCT user_id) FILTER (WHERE step = 'DOWNLOAD') AS downloaders,
    count(DISTINCT user_id) FILTER (WHERE step = 'INSTALL') AS installers,
    count(DISTINCT user_id) FILTER (WHERE step = 'UNINSTALL') AS uninstallers,
    installers / nullif(clickers, 0) AS install_rate
FROM steps
GROUP BY is_total, channel

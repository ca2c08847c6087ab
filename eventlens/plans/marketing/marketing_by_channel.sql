-- Promotion events per channel, behavior and sliding hour.
WITH slides AS (
    SELECT channel, behavior, CAST(floor(epoch_ms / 5000) AS BIGINT) AS slide
    FROM marketing_events AS m
    WHERE epoch_ms IS NOT NULL
        AND translate(behavior, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            IS DISTINCT FROM 'UNINSTALL'
)
SELECT channel, behavior, (slide + k) * 5 AS window_end, count(*) AS cnt
FROM slides, range(1, 721) AS steps(k)
GROUP BY ALL

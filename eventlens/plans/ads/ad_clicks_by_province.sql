-- Ad clicks per province and sliding hour.
SELECT province, (CAST(floor(epoch_s / 300) AS BIGINT) + k) * 300 AS window_end, count(*) AS cnt
FROM ad_clicks, range(1, 13) AS slides(k)
WHERE epoch_s IS NOT NULL
GROUP BY ALL

-- The usable lines of the ad_clicks feed as typed rows.
WITH parsed AS (
    SELECT
        seq,
        try_cast(regexp_extract(f[1], '^[+-]?[0-9]+$') AS BIGINT) AS user_id,
        try_cast(regexp_extract(f[2], '^[+-]?[0-9]+$') AS BIGINT) AS ad_id,
        nullif(f[3], '') AS province,
        nullif(f[4], '') AS city,
        try_cast(regexp_extract(f[5], '^[+-]?[0-9]+$') AS BIGINT) AS epoch_s
    FROM (SELECT seq, string_split(line, ',') AS f FROM log_lines WHERE feed = 'ad_clicks')
)
SELECT * FROM parsed
WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND epoch_s IS NOT NULL

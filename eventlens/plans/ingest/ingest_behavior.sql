-- The usable lines of the behavior feed as typed rows.
WITH parsed AS (
    SELECT
        seq,
        try_cast(regexp_extract(f[1], '^[+-]?[0-9]+$') AS BIGINT) AS user_id,
        try_cast(regexp_extract(f[2], '^[+-]?[0-9]+$') AS BIGINT) AS item_id,
        try_cast(regexp_extract(f[3], '^[+-]?[0-9]+$') AS INTEGER) AS category_id,
        nullif(f[4], '') AS behavior,
        try_cast(regexp_extract(f[5], '^[+-]?[0-9]+$') AS BIGINT) AS epoch_s
    FROM (SELECT seq, string_split(line, ',') AS f FROM log_lines WHERE feed = 'behavior')
)
SELECT * FROM parsed
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
    AND epoch_s IS NOT NULL

-- The usable lines of the logins feed as typed rows.
WITH parsed AS (
    SELECT
        seq,
        try_cast(regexp_extract(f[1], '^[+-]?[0-9]+$') AS BIGINT) AS user_id,
        nullif(f[2], '') AS ip,
        nullif(f[3], '') AS login_state,
        try_cast(regexp_extract(f[4], '^[+-]?[0-9]+$') AS BIGINT) AS epoch_s
    FROM (SELECT seq, string_split(line, ',') AS f FROM log_lines WHERE feed = 'logins')
)
SELECT * FROM parsed
WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL

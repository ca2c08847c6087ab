-- The usable web server lines as typed rows.
WITH parsed AS (
    SELECT
        seq,
        nullif(f[1], '') AS ip,
        nullif(f[2], '') AS user_id,
        CAST(epoch(try_strptime(f[4], '%d/%m/%Y:%H:%M:%S')) AS BIGINT)
            - try_cast(f[5][1] || f[5][2:3] AS BIGINT) * 3600
            - try_cast(f[5][1] || f[5][4:5] AS BIGINT) * 60 AS epoch_s,
        nullif(f[6], '') AS http_method,
        nullif(f[7], '') AS url
    FROM (SELECT seq, string_split(line, ' ') AS f FROM log_lines WHERE feed = 'access')
    WHERE len(f) >= 7
        AND strftime(try_strptime(f[4], '%d/%m/%Y:%H:%M:%S'), '%d/%m/%Y:%H:%M:%S') = f[4]
        AND regexp_full_match(f[5], '[+-][0-9][0-9][0-5][0-9]') AND f[5][2:5] <= '1800'
)
SELECT * FROM parsed

-- Every line of every feed as counted, late or rejected, per hour.
WITH formats(feed, separator, n_fields, numbers, wait_s) AS (
    VALUES
        ('behavior', ',', 5, [1, 2, 3, 5], 0),
        ('access', ' ', 7, [], 1),
        ('ad_clicks', ',', 5, [1, 2, 5], 0),
        ('logins', ',', 4, [1, 4], 3),
        ('orders', ',', 4, [1, 4], 0),
        ('receipts', ',', 3, [3], 0)
),
fields AS (
    SELECT
        *,
        string_split(line, separator) AS f,
        [try_cast(regexp_extract(f[i], '^[+-]?[0-9]+$') AS BIGINT) FOR i IN numbers] AS parsed
    FROM log_lines LEFT JOIN formats USING (feed)
),
timed AS (
    SELECT
        *,
        CASE
            WHEN len(f) < n_fields OR list_count(parsed) < len(numbers) THEN NULL
            WHEN feed = 'behavior' AND try_cast(f[3] AS INTEGER) IS NULL THEN NULL
            WHEN feed <> 'access' THEN parsed[-1]
            WHEN strftime(try_strptime(f[4], '%d/%m/%Y:%H:%M:%S'), '%d/%m/%Y:%H:%M:%S') = f[4]
                AND f[4][7:10] <> '0000'
                AND regexp_full_match(f[5], '[+-][0-9][0-9][0-5][0-9]') AND f[5][2:5] <= '1800'
            THEN CAST(epoch(try_strptime(f[4], '%d/%m/%Y:%H:%M:%S')) AS BIGINT)
                - try_cast(f[5][1] || f[5][2:3] AS BIGINT) * 3600
                - try_cast(f[5][1] || f[5][4:5] AS BIGINT) * 60
        END AS epoch_s
    FROM fields
),
judged AS (
    SELECT
        feed,
        epoch_s + (3600 - (epoch_s % 3600 + 3600) % 3600) AS window_end,
        CASE
            WHEN epoch_s IS NULL THEN 'rejected'
            WHEN max(epoch_s) OVER so_far >= window_end + wait_s THEN 'late'
            ELSE 'counted'
        END AS status
    FROM timed
    WINDOW so_far AS (PARTITION BY feed ORDER BY seq)
)
SELECT feed, window_end, status, count(*) AS cnt FROM judged GROUP BY ALL

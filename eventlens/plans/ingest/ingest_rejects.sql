-- The unusable lines of all feeds, each with its reason.
WITH formats(feed, separator, n_fields, numbers) AS (
    VALUES
        ('behavior', ',', 5, [1, 2, 3, 5]),
        ('access', ' ', 7, []),
        ('ad_clicks', ',', 5, [1, 2, 5]),
        ('logins', ',', 4, [1, 4]),
        ('orders', ',', 4, [1, 4]),
        ('receipts', ',', 3, [3])
),
judged AS (
    SELECT
        seq,
        feed,
        line,
        CASE
            WHEN n_fields IS NULL THEN 'unknown feed'
            WHEN line IS NULL OR len(f) < n_fields THEN 'too few fields'
            WHEN list_count(
                [try_cast(regexp_extract(f[i], '^[+-]?[0-9]+$') AS BIGINT) FOR i IN numbers]
            ) < len(numbers) THEN 'bad number'
            WHEN feed = 'behavior' AND try_cast(f[3] AS INTEGER) IS NULL THEN 'bad number'
            WHEN feed = 'access' AND (
                strftime(try_strptime(f[4], '%d/%m/%Y:%H:%M:%S'), '%d/%m/%Y:%H:%M:%S') = f[4]
                AND regexp_full_match(f[5], '[+-][0-9][0-9][0-5][0-9]') AND f[5][2:5] <= '1800'
            ) IS NOT TRUE THEN 'bad time'
        END AS reason
    FROM (
        SELECT *, string_split(line, separator) AS f FROM log_lines LEFT JOIN formats USING (feed)
    )
)
SELECT * FROM judged WHERE reason IS NOT NULL

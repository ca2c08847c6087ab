-- One printable leaderboard of the five hottest items per window.
WITH counts AS (
    SELECT item_id, (CAST(floor(epoch_s / 300) AS BIGINT) + k) * 300 AS window_end, count(*) AS cnt
    FROM behavior_events, range(1, 13) AS slides(k)
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND epoch_s IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS row_num
    FROM counts
    QUALIFY row_num <= 5
)
SELECT
    window_end,
    concat_ws(
        chr(10),
        repeat('=', 35),
        '窗口结束时间：'
            || strftime(make_timestamp((window_end + 28800) * 1000000), '%Y-%m-%d %H:%M:%S.0'),
        string_agg(
            format('NO {}: 商品ID = {} 热门度 = {}', row_num, item_id, cnt), chr(10) ORDER BY row_num
        ),
        repeat('=', 35),
        chr(10)
    ) AS report
FROM ranked
GROUP BY window_end

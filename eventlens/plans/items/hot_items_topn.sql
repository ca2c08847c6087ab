-- The five most viewed items per sliding hour, from queue messages taken once each.
WITH parsed AS (
    SELECT
        shard,
        msg_offset,
        appended_ms,
        try_cast(regexp_extract(f[1], '^[+-]?[0-9]+$') AS BIGINT) AS user_id,
        try_cast(regexp_extract(f[2], '^[+-]?[0-9]+$') AS BIGINT) AS item_id,
        try_cast(regexp_extract(f[3], '^[+-]?[0-9]+$') AS INTEGER) AS category_id,
        nullif(f[4], '') AS behavior,
        try_cast(regexp_extract(f[5], '^[+-]?[0-9]+$') AS BIGINT) AS epoch_s
    FROM (SELECT DISTINCT *, string_split(line, ',') AS f FROM behavior_topic)
),
events AS (
    SELECT * FROM parsed WHERE user_id IS NOT NULL AND category_id IS NOT NULL
),
counts AS (
    SELECT item_id, (CAST(floor(epoch_s / 300) AS BIGINT) + k) * 300 AS window_end, count(*) AS cnt
    FROM events, range(1, 13) AS slides(k)
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND epoch_s IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS row_num
    FROM counts
    QUALIFY row_num <= 5
)
SELECT window_end, row_num, item_id, cnt FROM ranked

WITH timeline AS (
    SELECT aid, insert_time AS valid_from, COLUMNS('_count$') FROM {{readings}}
    WHERE insert_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY aid, insert_time ORDER BY offer_id DESC NULLS LAST) = 1
), versions AS (
    SELECT *, [view_count, danmaku_count, reply_count, favorite_count, coin_count, share_count, like_count] AS counters
    FROM timeline
    QUALIFY counters IS DISTINCT FROM lag(counters) OVER (PARTITION BY aid ORDER BY valid_from)
)
SELECT aid, valid_from, lead(valid_from) OVER own AS valid_to, COLUMNS('_count$'),
       view_count - lag(view_count) OVER own AS views_gained
FROM versions
WINDOW own AS (PARTITION BY aid ORDER BY valid_from)

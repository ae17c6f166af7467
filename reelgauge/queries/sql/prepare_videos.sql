SELECT aid, title, tname, owner_name, published_at AS pubdate, duration, view_count, danmaku_count, reply_count,
       favorite_count, coin_count, share_count, like_count, duration / 60 AS duration_min
FROM {{dated_videos}}

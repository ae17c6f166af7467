SELECT aid, pubdate, published_at FROM {{dated_videos}}

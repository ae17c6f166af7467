SELECT aid, pubdate_day FROM {{dated_videos}}

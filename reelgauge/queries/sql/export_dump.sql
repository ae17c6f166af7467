WITH literals AS (
    SELECT aid, owner_mid, pubdate, duration, cid, COLUMNS('_count$|^dimension_'),
           '''' || replace(replace(replace(replace(regexp_replace(
               COLUMNS(['bvid', 'title', 'tname', 'owner_name', 'description', 'dynamic', 'pic_url', 'short_link',
                        'rcmd_reason']),
               $$([\\'"])$$, '\\\1', 'g'), chr(10), '\n'), chr(13), '\r'), chr(0), '\0'), chr(26), '\Z')
                   || '''' AS "\0",
           strftime(make_timestamp(epoch_us(insert_time)), '''%Y-%m-%d %H:%M:%S''') AS insert_time
    FROM weekly_videos
)
SELECT aid, '(' || array_to_string([coalesce(field, 'NULL') FOR field IN [
    aid::VARCHAR, bvid, title, tname, owner_mid::VARCHAR, owner_name, pubdate::VARCHAR, duration::VARCHAR, description,
    dynamic, pic_url, view_count::VARCHAR, danmaku_count::VARCHAR, reply_count::VARCHAR, favorite_count::VARCHAR,
    coin_count::VARCHAR, share_count::VARCHAR, like_count::VARCHAR, cid::VARCHAR, dimension_width::VARCHAR,
    dimension_height::VARCHAR, short_link, rcmd_reason, insert_time]], ',') || ')' AS tuple_text
FROM literals

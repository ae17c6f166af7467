WITH decoded AS (
    SELECT *, {
        aid: ints[1], bvid: texts[2], title: texts[3], tname: texts[4], owner_mid: ints[5], owner_name: texts[6],
        pubdate: ints[7], duration: try_cast(ints[8] AS INT), description: texts[9], dynamic: texts[10],
        pic_url: texts[11], view_count: ints[12], danmaku_count: try_cast(ints[13] AS INT),
        reply_count: try_cast(ints[14] AS INT), favorite_count: try_cast(ints[15] AS INT),
        coin_count: try_cast(ints[16] AS INT), share_count: try_cast(ints[17] AS INT),
        like_count: try_cast(ints[18] AS INT), cid: ints[19], dimension_width: try_cast(ints[20] AS INT),
        dimension_height: try_cast(ints[21] AS INT), short_link: texts[22], rcmd_reason: texts[23],
        insert_time: CASE WHEN regexp_full_match(fields[24], $$'\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d'$$)
                               AND texts[24] NOT LIKE '0000%'
                          THEN make_timestamptz(epoch_us(try_cast(texts[24] AS TIMESTAMP))) END
    } AS video
    FROM {{dump_fields}} WHERE table_name = 'weekly_videos'
), judged AS (
    -- A field does not fit its column if it decodes to null without being NULL.
    SELECT *, CASE WHEN is_cut THEN 'cut'
                   WHEN len(fields) <> 24 THEN 'field_count'
                   WHEN len([1 FOR kind IN json_type(to_json(video), '$.*') IF kind = 'NULL'])
                        <> len([1 FOR field IN fields IF field = 'NULL']) THEN 'bad_value' END AS error
    FROM decoded
)
SELECT dump_id, line_no, tuple_no, error, unnest(CASE WHEN error IS NULL THEN video END) FROM judged

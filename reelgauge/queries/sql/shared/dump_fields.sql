-- Every tuple of the dumps with its fields, each as text and as an integer; a field of another form is null there.
WITH tuples AS (
    SELECT dump_id, line_no, table_name, generate_subscripts(found, 1)::INT AS tuple_no, unnest(found) AS tuple_text
    FROM (SELECT *, regexp_extract(line_text, '^INSERT INTO `([^`]+)` VALUES ', 1) AS table_name,
                 regexp_extract_all(line_text[length(table_name) + 23:],
                                    $$(?s)\((?:[^')]|'(?:[^'\\]|\\.?)*(?:'|\z))*\)?$$) AS found
          FROM dump_lines)
    WHERE table_name <> ''
)
SELECT dump_id, line_no, tuple_no, table_name,
       NOT regexp_full_match(tuple_text, $$(?s)\((?:[^')]|'(?:[^'\\]|\\.)*')*\)$$) AS is_cut,
       regexp_extract_all(tuple_text[2:-2] || ',', $$(?s)((?:[^',]|'(?:[^'\\]|\\.)*')*),$$, 1) AS fields,
       [CASE WHEN regexp_full_match(field, '-?[0-9]+') THEN try_cast(field AS BIGINT) END FOR field IN fields] AS ints,
       [CASE WHEN regexp_full_match(field, $$(?s)'(?:[^'\\]|\\.|'')*'$$) THEN coalesce(array_to_string([
            CASE piece WHEN '\0' THEN chr(0) WHEN '\b' THEN chr(8) WHEN '\n' THEN chr(10) WHEN '\r' THEN chr(13)
                       WHEN '\t' THEN chr(9) WHEN '\Z' THEN chr(26)
                       ELSE regexp_replace(piece, $$^['\\]$$, '') END
            FOR piece IN regexp_extract_all(field[2:-2], $$(?s)[^'\\]+|\\.|''$$)], ''), '') END
        FOR field IN fields] AS texts
FROM tuples

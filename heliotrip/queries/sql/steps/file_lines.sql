WITH files AS (
    SELECT file_id, content, string_split_regex(coalesce(content, ''), '\r?\n') AS lines,
           [CASE WHEN name IN ('ts', 'time_stamp', 'utc_tstamp') THEN 'ts'
                 WHEN name = 'c_id' THEN 'c_id'
                 WHEN name IN ('d', 'duration') THEN 'd'
                 WHEN name IN ('e', 'energy') THEN 'e'
                 WHEN name IN ('v', 'voltage') THEN 'v'
                 WHEN name IN ('f', 'frequency') THEN 'f'
                 WHEN name IN ('p', 'power', 'vmin', 'vmax', 'vmean') THEN 'discarded'
                 ELSE 'unknown' END FOR name IN string_split(lines[1], ',')] AS meanings
    FROM reading_files
)
SELECT file_id, meanings, lines[1] AS header,
       CASE WHEN coalesce(content, '') = '' THEN 'empty'
            WHEN list_contains(meanings, 'unknown') THEN 'unknown column'
            WHEN NOT list_has_all(meanings, ['ts', 'c_id', 'd', 'e', 'v', 'f']) THEN 'missing column'
            WHEN len([m FOR m IN meanings IF m <> 'discarded']) > 6 THEN 'repeated column'
            ELSE 'accepted' END AS status,
       generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS line
FROM files

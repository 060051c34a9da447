-- uses: file_lines
WITH fields AS (
    SELECT file_id, line_no,
           [trim(string_split(line, ',')[list_position(meanings, name)], ' ')
            FOR name IN ['ts', 'c_id', 'd', 'e', 'v', 'f']] AS texts,
           [if(regexp_full_match(t, '[+-]?[0-9]+'), t, NULL) FOR t IN texts] AS integers,
           [if(regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(try_cast(t AS DOUBLE)), try_cast(t AS DOUBLE), NULL) FOR t IN texts] AS decimals
    FROM file_lines
    WHERE status = 'accepted' AND line_no > 1 AND len(string_split(line, ',')) = len(meanings)
)
SELECT file_id, line_no, to_timestamp(epoch(try_strptime(texts[1], '%Y-%m-%d %H:%M:%S'))) AS ts,
       try_cast(integers[2] AS BIGINT) AS c_id, coalesce(try_cast(integers[3] AS INTEGER), 0) AS d_key,
       decimals[4] AS e, decimals[5] AS v, decimals[6] AS f
FROM fields
WHERE c_id IS NOT NULL AND strftime(try_strptime(texts[1], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = texts[1]

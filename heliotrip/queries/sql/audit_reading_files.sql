-- uses: file_lines, ingest_reading_files
SELECT file_id, status,
       count(*) FILTER (line_no > 1 AND line <> '') AS data_lines,
       count(*) FILTER (line_no > 1 AND line <> '' AND line = header) AS repeated_headers,
       count(ts) AS rows_accepted,
       data_lines - repeated_headers - rows_accepted AS rows_rejected,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM file_lines LEFT JOIN ingest_reading_files USING (file_id, line_no)
GROUP BY file_id, status

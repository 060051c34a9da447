-- uses: raw_reconnections
SELECT * FROM raw_reconnections

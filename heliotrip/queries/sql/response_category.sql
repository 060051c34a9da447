-- uses: raw_responses
SELECT * FROM raw_responses

-- uses: raw_responses
SELECT run_id, c_id, response_category FROM raw_responses

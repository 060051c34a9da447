-- uses: variant_cohort, variant_metadata, variant_responses
SELECT *
FROM (SELECT DISTINCT run_id, c_id FROM variant_cohort WHERE aligned)
JOIN variant_metadata USING (c_id) JOIN variant_responses USING (run_id, c_id)

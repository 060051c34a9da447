-- uses: droop_compliance, raw_metadata
SELECT run_id, standard_version, size_group, compliance_status, count(*) AS x,
       (sum(count(*)) OVER (PARTITION BY run_id, standard_version, size_group))::BIGINT AS n
FROM droop_compliance JOIN raw_metadata USING (c_id)
GROUP BY run_id, standard_version, size_group, compliance_status

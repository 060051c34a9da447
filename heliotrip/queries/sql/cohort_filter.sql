-- uses: raw_cohort
SELECT run_id, c_id, ts, site_id, standard_version, size_group, power_kw, v, f, aligned FROM raw_cohort

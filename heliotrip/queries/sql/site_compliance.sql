-- uses: site_performance, downsample_response
WITH diffs AS (
    SELECT run_id, site_id, (site_norm_power - norm_power) / nullif(norm_power, 0) AS diff
    FROM site_performance JOIN downsample_response USING (run_id) WHERE ts = time_group
), thresholds AS (
    SELECT run_id,
           if(bool_or(norm_power = 0), 'inf'::DOUBLE, avg((1 - norm_power) / nullif(norm_power, 0))) AS threshold
    FROM downsample_response GROUP BY run_id
), errors AS (
    SELECT run_id, site_id, min(diff) AS min_diff, max(diff) AS max_diff, avg(diff) AS mean_diff,
           avg(abs(diff)) AS mean_abs_diff, (max_diff <= 0)::INTEGER AS below_spec,
           (min_diff >= 0)::INTEGER AS above_spec, 1 - below_spec - above_spec AS mixed_spec,
           (below_spec + above_spec) * mean_diff + mixed_spec * mean_abs_diff AS combined_error,
           CASE WHEN mixed_spec = 1 THEN 'Ambiguous'
                WHEN above_spec = 1 AND combined_error - threshold > 1e-12 * threshold THEN 'Non Compliant'
                WHEN above_spec = 1 THEN 'Above Ideal Response'
                ELSE 'Compliant' END AS compliance_status
    FROM diffs JOIN thresholds USING (run_id) GROUP BY run_id, site_id, threshold HAVING count(diff) = count(*)
)
SELECT * FROM (SELECT DISTINCT run_id, site_id FROM diffs) LEFT JOIN errors USING (run_id, site_id)

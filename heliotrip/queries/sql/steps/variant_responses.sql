-- uses: variant_cohort, variant_features, detect_load_shedding
SELECT run_id, c_id,
       CASE WHEN ufls_status = 'UFLS Dropout' THEN 'UFLS Dropout'
            WHEN num_data_points IS NULL THEN NULL
            WHEN num_data_points < 300 / d THEN '6 Not enough data'
            WHEN event_power < 0.1 THEN '5 Off at t0'
            WHEN min_norm_power IS NULL THEN NULL
            WHEN min_norm_power >= 0.96 THEN '1 Ride Through'
            WHEN num_con_zeros = 0 THEN '2 Curtail'
            WHEN num_con_zeros = 1 THEN '3 Drop to Zero'
            ELSE '4 Disconnect' END AS response_category,
       coalesce(response_category IN ('3 Drop to Zero', '4 Disconnect'), false) AS disconnected,
       coalesce(response_category <> '6 Not enough data', false) AS usable
FROM (SELECT DISTINCT run_id, c_id, d FROM variant_cohort)
LEFT JOIN variant_features USING (run_id, c_id) LEFT JOIN detect_load_shedding USING (run_id, c_id)

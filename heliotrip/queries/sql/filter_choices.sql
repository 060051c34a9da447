-- uses: raw_metadata, clean_metadata
WITH eligible AS (
    SELECT * FROM (FROM raw_metadata UNION ALL BY NAME FROM clean_metadata)
    ANTI JOIN off_grid_postcodes ON postcode = s_postcode
    WHERE con_type IN ('pv_site_net', 'pv_site', 'pv_inverter_net', 'pv_inverter')
      AND sum_ac <= 100 AND standard_version IS NOT NULL
), choices(variant, "filter", value) AS (
    SELECT variant, 'postcodes', s_postcode::VARCHAR FROM eligible
    UNION ALL SELECT variant, 'manufacturers', manufacturer FROM eligible
    UNION ALL SELECT variant, 'models', model FROM eligible
    UNION ALL SELECT variant, 'sites', site_id::VARCHAR FROM eligible
    UNION ALL SELECT variant, 'circuits', c_id::VARCHAR FROM eligible
)
SELECT variant, "filter", value, count(*) AS circuits FROM choices WHERE value IS NOT NULL GROUP BY ALL

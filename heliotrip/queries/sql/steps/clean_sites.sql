-- uses: site_cleaning_report
SELECT site_id, s_state, s_postcode, pv_installation_year_month, ac AS sum_ac, ac AS first_ac, manufacturer, model,
       if(ac >= 30, '30-100kW', '<30 kW') AS size_group
FROM site_cleaning_report
WHERE ac IS NOT NULL

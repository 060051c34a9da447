SELECT site_id, first(s_state ORDER BY src_order) AS s_state, first(s_postcode ORDER BY src_order) AS s_postcode,
       first(pv_installation_year_month ORDER BY src_order) AS pv_installation_year_month,
       sum(ac ORDER BY src_order) AS sum_ac, first(ac ORDER BY src_order) AS first_ac,
       string_agg(coalesce(manufacturer, 'NA'), ' ' ORDER BY src_order) AS manufacturer,
       string_agg(coalesce(model, 'NA'), ' ' ORDER BY src_order) AS model,
       if(first_ac >= 30, '30-100kW', '<30 kW') AS size_group
FROM sites
WHERE site_id IS NOT NULL AND isfinite(ac)
GROUP BY site_id

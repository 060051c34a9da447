-- uses: site_cleaning_report, judged_edits
WITH latest AS (
    SELECT site_id, field, last(new_value ORDER BY edit_id) AS new_value
    FROM judged_edits WHERE target = 'sites_cleaned' AND fits GROUP BY ALL
), edited AS (
    SELECT site_id, list(field) AS fields, map_from_entries(list((field, new_value))) AS cells
    FROM latest GROUP BY site_id
)
SELECT site_id,
       if('s_postcode' IN fields, cells['s_postcode']::INTEGER, s_postcode) AS s_postcode,
       if('s_state' IN fields, cells['s_state'], s_state) AS s_state,
       if('ac' IN fields, cells['ac']::DOUBLE, ac) AS ac,
       if('dc' IN fields, cells['dc']::DOUBLE, dc) AS dc,
       if('manufacturer' IN fields, cells['manufacturer'], manufacturer) AS manufacturer,
       if('model' IN fields, cells['model'], model) AS model,
       if('pv_installation_year_month' IN fields, cells['pv_installation_year_month'], pv_installation_year_month)
           AS pv_installation_year_month,
       coalesce(len(fields), 0)::INTEGER AS cells_edited
FROM site_cleaning_report LEFT JOIN edited USING (site_id)

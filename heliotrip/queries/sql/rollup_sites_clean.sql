WITH names AS (
    SELECT source_name, last(canonical_name ORDER BY src_order) AS name FROM manufacturer_map GROUP BY source_name
), inverters AS (
    SELECT sites.*, name, if(isfinite(ac), ac, NULL) AS given_ac, if(isfinite(dc), dc, NULL) AS given_dc,
           given_ac / nullif(given_dc, 0) AS ratio,
           CASE WHEN given_ac <= 150 THEN given_ac
                WHEN given_dc IS NULL THEN NULL
                WHEN given_dc = 0 OR ratio > 0.1 THEN given_ac / 1000
                ELSE given_ac END AS fixed_ac
    FROM sites LEFT JOIN names ON manufacturer = source_name
    WHERE site_id IS NOT NULL
)
SELECT site_id, first(s_state ORDER BY src_order) AS s_state, first(s_postcode ORDER BY src_order) AS s_postcode,
       first(pv_installation_year_month ORDER BY src_order) AS pv_installation_year_month,
       if(count(fixed_ac) = count(*), sum(fixed_ac ORDER BY src_order), NULL) AS ac,
       if(count(given_ac) = count(*), sum(given_ac ORDER BY src_order), NULL) AS ac_old,
       if(count(given_dc) = count(*), sum(given_dc ORDER BY src_order), NULL) AS dc,
       if(count(ratio) = count(*), avg(ratio), NULL) AS ac_dc_ratio,
       count(*) AS rows_grouped,
       CASE WHEN count(name) < count(*) THEN 'NA' WHEN count(DISTINCT name) > 1 THEN 'Mixed' ELSE min(name) END
           AS manufacturer,
       string_agg(coalesce(model, 'NA'), ' ' ORDER BY src_order) AS model
FROM inverters
GROUP BY site_id

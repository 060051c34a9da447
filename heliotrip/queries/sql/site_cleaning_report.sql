-- uses: rollup_sites_clean, site_peak_power
WITH scaled AS (
    SELECT s.*, max_power_kw AS peak,
           CASE WHEN peak = 0 OR (dc / 1000) / abs(peak) >= 0.9 THEN dc
                ELSE dc * ceil(peak / nullif(dc / 1000, 0)) END AS new_dc,
           (new_dc <> dc)::INTEGER AS change_dc,
           CASE WHEN peak = 0 OR ac / abs(peak) >= 0.6 THEN ac
                WHEN change_dc = 0 THEN ac * ceil((new_dc / 1000) / nullif(ac, 0))
                WHEN change_dc = 1 THEN ac * ceil(peak / nullif(ac, 0)) END AS new_ac
    FROM rollup_sites_clean s LEFT JOIN site_peak_power USING (site_id)
)
SELECT site_id, s_state, s_postcode, pv_installation_year_month, manufacturer, model, rows_grouped, ac_dc_ratio,
       ac_old, dc AS dc_old, peak AS max_power_kw, new_ac AS ac, new_dc AS dc,
       (new_ac <> ac_old)::INTEGER AS change_ac, change_dc
FROM scaled

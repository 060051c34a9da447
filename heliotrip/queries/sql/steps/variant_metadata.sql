-- uses: variant_circuits, variant_sites, variant_standards
SELECT c_id, site_id, variant, con_type, polarity, manual_droop_compliance, manual_reconnect_compliance,
       s_state, s_postcode, install_date, standard_version, size_group, sum_ac, first_ac, manufacturer, model
FROM variant_circuits JOIN variant_sites USING (site_id) JOIN variant_standards USING (site_id)

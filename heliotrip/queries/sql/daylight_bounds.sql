-- uses: sun_times
SELECT sun_times.*
FROM sun_times SEMI JOIN (interval_power JOIN rollup_sites_clean USING (site_id))
    ON s_postcode = postcode AND make_timestamp(epoch_us(ts))::DATE = date

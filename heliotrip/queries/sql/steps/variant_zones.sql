-- uses: variant_sites, ingest_postcodes
SELECT run_id, site_id, s_postcode, lat, lon,
       2 * 6378.137 * asin(sqrt(sin(radians(lat - event_lat) / 2) ** 2
           + cos(radians(lat)) * cos(radians(event_lat)) * sin(radians(lon - event_lon) / 2) ** 2)) AS distance,
       CASE WHEN distance < 200 THEN '1 Zone' WHEN distance < 600 THEN '2 Zone'
            WHEN distance < 1000 THEN '3 Zone' WHEN distance >= 1000 THEN '4 Undefined' END AS zone
FROM event_runs JOIN (SELECT DISTINCT site_id, s_state AS region FROM sites) USING (region)
JOIN variant_sites USING (site_id) LEFT JOIN ingest_postcodes ON postcode = s_postcode

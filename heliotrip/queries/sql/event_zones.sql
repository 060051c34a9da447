-- uses: raw_zones
SELECT * FROM raw_zones

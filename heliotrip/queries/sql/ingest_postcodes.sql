SELECT postcode, lon, lat
FROM postcodes
WHERE postcode IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY postcode ORDER BY src_order DESC) = 1 AND isfinite(lon) AND isfinite(lat)

-- uses: dated_size_registry
WITH counts(table_name, rule, violations) AS (
    SELECT 'registry_by_size', 'date', count(*) - (SELECT count(*) FROM dated_size_registry) FROM registry_by_size
    UNION ALL
    SELECT 'registry_by_size', 'sizegroup', count(*) FROM registry_by_size
    WHERE (sizegroup IN ('<30 kW', '30-100kW')) IS NOT TRUE
    UNION ALL
    SELECT 'registry_by_size', 'state', count(*) FROM registry_by_size
    WHERE (state IN ('NSW', 'VIC', 'SA', 'TAS', 'QLD', 'NT', 'ACT', 'WA')) IS NOT TRUE
    UNION ALL
    SELECT 'registry_by_size', 'capacity', count(*) FROM registry_by_size WHERE isfinite(capacity) IS NOT TRUE
    UNION ALL
    SELECT 'registry_by_size', 'history', if(count(*) = 0, 1, 0) FROM dated_size_registry WHERE date < '2015-10-01'
    UNION ALL SELECT 'postcodes', 'postcode', count(*) FROM postcodes WHERE postcode IS NULL
    UNION ALL SELECT 'postcodes', 'lon', count(*) FROM postcodes WHERE isfinite(lon) IS NOT TRUE
    UNION ALL SELECT 'postcodes', 'lat', count(*) FROM postcodes WHERE isfinite(lat) IS NOT TRUE
)
SELECT *, violations = 0 AS passed FROM counts

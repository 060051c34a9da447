-- uses: dated_size_registry
WITH observed AS (
    SELECT * FROM dated_size_registry
    QUALIFY row_number() OVER (PARTITION BY date, state, sizegroup ORDER BY src_order DESC) = 1
), days AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM observed
), grid AS (
    SELECT *, unnest(['<30 kW', '30-100kW']) AS sizegroup
    FROM (SELECT date, unnest(['QLD', 'NSW', 'VIC', 'TAS', 'SA', 'WA']) AS state FROM days)
)
SELECT grid.*, coalesce(number, 0) AS number, if(isfinite(capacity), capacity, 0) AS capacity
FROM grid ASOF LEFT JOIN observed USING (state, sizegroup, date)

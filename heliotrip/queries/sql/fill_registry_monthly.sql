WITH observed AS (
    SELECT try_strptime(r.date, '%Y-%m-%d')::DATE AS date, state,
           coalesce(r.manufacturer, 'Other') AS manufacturer, number, capacity
    FROM registry_by_manufacturer r
    WHERE strftime(try_strptime(r.date, '%Y-%m-%d'), '%Y-%m-%d') = r.date
    QUALIFY row_number()
        OVER (PARTITION BY r.date, state, coalesce(r.manufacturer, 'Other') ORDER BY src_order DESC) = 1
), days AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date,
           list(DISTINCT manufacturer) AS names
    FROM observed
), grid AS (
    SELECT date, state, unnest(names) AS manufacturer
    FROM (SELECT *, unnest(['QLD', 'NSW', 'VIC', 'TAS', 'SA', 'WA']) AS state FROM days WHERE day(date) = 1)
)
SELECT grid.*, coalesce(number, 0) AS number, if(isfinite(capacity), capacity, 0) AS capacity
FROM grid ASOF LEFT JOIN observed USING (state, manufacturer, date)

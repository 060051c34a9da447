-- uses: fill_registry_monthly
WITH months AS (
    SELECT date, state AS s_state, manufacturer,
           CASE WHEN date < '2015-10-01' THEN 'AS4777.3:2005' WHEN date < '2016-11-01' THEN 'Transition'
                WHEN date >= '2020-10-01' AND state = 'SA' THEN 'AS4777.2:2015 VDRT'
                ELSE 'AS4777.2:2015' END AS standard_version,
           number, capacity
    FROM fill_registry_monthly
), eras AS (
    SELECT s_state, manufacturer, standard_version, min(date) AS began FROM months GROUP BY ALL
), starts AS (
    SELECT s_state, manufacturer, eras.standard_version, coalesce(max(capacity) FILTER (date < began), 0) AS initial_cap
    FROM eras JOIN months USING (s_state, manufacturer) GROUP BY ALL
)
SELECT months.*, initial_cap, capacity - initial_cap AS standard_capacity
FROM months JOIN starts USING (s_state, manufacturer, standard_version)

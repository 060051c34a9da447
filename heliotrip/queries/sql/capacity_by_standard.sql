-- uses: fill_registry_daily
WITH days AS (
    SELECT date, state AS s_state, sizegroup AS size_group,
           CASE WHEN date < '2015-10-01' THEN 'AS4777.3:2005' WHEN date < '2016-11-01' THEN 'Transition'
                WHEN date >= '2020-10-01' AND state = 'SA' THEN 'AS4777.2:2015 VDRT'
                ELSE 'AS4777.2:2015' END AS standard_version,
           capacity
    FROM fill_registry_daily
), eras AS (
    SELECT s_state, size_group, standard_version, min(capacity) AS lowest FROM days GROUP BY ALL
), starts AS (
    SELECT s_state, size_group, eras.standard_version,
           if(eras.standard_version = 'AS4777.3:2005', 0,
              coalesce(last(capacity ORDER BY date) FILTER (capacity < lowest), first(capacity ORDER BY date)))
               AS initial_cap
    FROM eras JOIN days USING (s_state, size_group) GROUP BY 1, 2, 3
)
SELECT days.*, initial_cap, capacity - initial_cap AS standard_capacity
FROM days JOIN starts USING (s_state, size_group, standard_version)

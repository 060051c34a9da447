-- uses: interval_power
WITH shortest AS (
    SELECT * FROM interval_power
    WHERE power_kw IS NOT NULL AND site_id IS NOT NULL
      AND con_type IN ('pv_site_net', 'pv_site', 'pv_inverter_net', 'pv_inverter')
    QUALIFY row_number() OVER (PARTITION BY c_id, ts ORDER BY d, d_key) = 1
)
SELECT site_id, max(total) AS max_power_kw
FROM (SELECT site_id, sum(power_kw) AS total FROM shortest GROUP BY site_id, ts)
GROUP BY site_id

-- uses: variant_sites
WITH texts AS (
    SELECT site_id, s_state,
           if(coalesce(pv_installation_year_month, '') IN ('', 'NaT', '0/01/1900'), '2015-11',
              pv_installation_year_month) AS given,
           if(length(given) = 10, given, given || '-28') AS completed,
           try_strptime(completed, '%Y-%m-%d')::DATE AS parsed
    FROM variant_sites
)
SELECT site_id, if(strftime(parsed, '%Y-%m-%d') = completed, parsed, NULL) AS install_date,
       CASE WHEN install_date < '2015-10-01' THEN 'AS4777.3:2005'
            WHEN install_date < '2016-11-01' THEN 'Transition'
            WHEN install_date IS NULL OR s_state IS NULL THEN NULL
            WHEN install_date >= '2020-10-01' AND s_state = 'SA' THEN 'AS4777.2:2015 VDRT'
            ELSE 'AS4777.2:2015' END AS standard_version
FROM texts

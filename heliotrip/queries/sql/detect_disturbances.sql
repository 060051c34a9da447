-- uses: interval_power, rollup_sites, ingest_postcodes
WITH solar AS MATERIALIZED (
    SELECT c_id, site_id, s_state AS region, s_postcode, d, ts, epoch(ts) AS second, power_kw
    FROM interval_power JOIN rollup_sites USING (site_id)
    WHERE con_type IN ('pv_site_net', 'pv_site', 'pv_inverter_net', 'pv_inverter') AND d IN (5, 30, 60)
      AND s_state IN ('QLD', 'NSW', 'VIC', 'SA', 'TAS', 'WA')
    QUALIFY row_number() OVER (PARTITION BY c_id, ts, d ORDER BY d != d_key) = 1
), watched AS (
    SELECT a.region, a.d AS duration, a.ts, a.second, a.site_id, lat, lon, b.power_kw / a.power_kw < 0.05 AS drops
    FROM solar a JOIN solar b ON b.c_id = a.c_id AND b.d = a.d AND b.second = a.second + a.d
    LEFT JOIN ingest_postcodes ON postcode = a.s_postcode
    WHERE a.power_kw > 0.1 AND b.power_kw IS NOT NULL
), flagged AS (
    SELECT region, duration, ts, second, count(*) AS circuits, count(*) FILTER (drops) AS dropped,
           avg(lat) FILTER (drops) AS lat, avg(lon) FILTER (drops) AS lon,
           second - lag(second) OVER (PARTITION BY region, duration ORDER BY second) AS gap
    FROM watched GROUP BY region, duration, ts, second
    HAVING 20 * count(*) FILTER (drops) >= count(*) AND count(DISTINCT site_id) FILTER (drops) >= 3
), chained AS (
    SELECT *, count(*) FILTER (gap > 300) OVER (PARTITION BY region, duration ORDER BY second) AS chain FROM flagged
)
SELECT region, duration, ts AS t0, count(*) OVER (PARTITION BY region, duration, chain) AS instants,
       circuits, dropped, lat, lon
FROM chained
QUALIFY row_number() OVER (PARTITION BY region, duration, chain ORDER BY dropped DESC, ts) = 1

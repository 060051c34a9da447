WITH winners AS (
    SELECT to_timestamp(epoch(try_strptime(g.ts, '%Y-%m-%d %H:%M:%S')) - 36000) AS instant, qld, nsw, vic, sa, tas, wa
    FROM grid_frequency g
    WHERE strftime(try_strptime(g.ts, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = g.ts
    QUALIFY row_number() OVER (PARTITION BY g.ts ORDER BY src_order DESC) = 1
), long AS (
    SELECT unnest(['QLD', 'NSW', 'VIC', 'SA', 'TAS', 'WA']) AS region, instant AS ts,
           unnest([qld, nsw, vic, sa, tas, wa]) AS f
    FROM winners
)
SELECT * FROM long WHERE isfinite(f)

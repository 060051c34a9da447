-- uses: raw_sample
SELECT run_id, manufacturer, model, count(*) FILTER (disconnected) AS x, count(*) AS n
FROM raw_sample WHERE usable GROUP BY ALL

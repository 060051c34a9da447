-- uses: raw_performance
SELECT * FROM raw_performance

-- uses: ingest_circuits
SELECT 'raw' AS variant, * FROM ingest_circuits

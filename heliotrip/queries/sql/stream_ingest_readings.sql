-- uses: dedupe_readings
SELECT * FROM dedupe_readings

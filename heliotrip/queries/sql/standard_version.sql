-- uses: raw_standards
SELECT * FROM raw_standards

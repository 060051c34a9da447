-- uses: raw_features
SELECT * FROM raw_features

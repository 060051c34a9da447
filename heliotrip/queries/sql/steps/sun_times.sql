-- uses: ingest_postcodes, rollup_sites_clean, interval_power, dedupe_readings
WITH wanted(postcode, date) AS (
    SELECT s_postcode, make_timestamp(epoch_us(ts))::DATE FROM interval_power JOIN rollup_sites_clean USING (site_id)
    UNION SELECT postcode, (SELECT make_timestamp(epoch_us(min(ts)))::DATE FROM dedupe_readings) FROM ingest_postcodes
), orbit AS (
    SELECT postcode, date, lat,
           round((date - DATE '2000-01-01')::DOUBLE - 0.0009 + lon / 360) + 0.0009 - lon / 360 AS j,
           357.5291 + 0.98560028 * j AS m,
           m + 1.9148 * sin(radians(m)) + 0.02 * sin(radians(2 * m)) + 0.0003 * sin(radians(3 * m)) + 282.9372 AS e
    FROM wanted JOIN ingest_postcodes USING (postcode)
), sun AS (
    SELECT postcode, date, asin(sin(radians(23.4397)) * sin(radians(e))) AS declination,
           j + 0.0053 * sin(radians(m)) - 0.0069 * sin(radians(2 * e)) AS noon,
           (sin(radians(-0.833)) - sin(radians(lat)) * sin(declination)) / (cos(radians(lat)) * cos(declination))
               AS cosine,
           degrees(acos(if(abs(cosine) <= 1, cosine, NULL))) / 360 AS half_day
    FROM orbit
)
SELECT postcode, date,
       strftime(TIMESTAMP '2000-01-01 21:00:00' + to_seconds(floor((noon - half_day) * 86400)), '%H:%M:%S') AS sunrise,
       strftime(TIMESTAMP '2000-01-01 23:00:00' + to_seconds(floor((noon + half_day) * 86400)), '%H:%M:%S') AS sunset
FROM sun

-- uses: sun_times
WITH first_day AS (
    SELECT * FROM sun_times WHERE date = (SELECT make_timestamp(epoch_us(min(ts)))::DATE FROM dedupe_readings)
), timed AS (
    SELECT c_id, sunrise, sunset, e, power_kw,
           strftime(make_timestamp(epoch_us(ts)) + INTERVAL 10 HOUR, '%H:%M:%S') AS clock,
           clock > sunrise AND clock < sunset AS by_day
    FROM interval_power JOIN dedupe_readings USING (c_id, ts, d_key) JOIN rollup_sites_clean USING (site_id)
    LEFT JOIN first_day ON postcode = s_postcode
    WHERE power_kw IS NOT NULL
), sums AS (
    SELECT c_id, sunrise, sunset, min(power_kw) AS min_power, max(power_kw) AS max_power,
           coalesce(sum(abs(e)) FILTER (by_day), 0) AS light, coalesce(sum(abs(e)) FILTER (NOT by_day), 0) AS dark
    FROM timed GROUP BY ALL
)
SELECT c_id, sunrise, sunset, light / 3600000 AS energy_day, dark / 3600000 AS energy_night,
       round_even(100 * light / nullif(light + dark, 0), 0) / 100 AS frac_day, min_power, max_power
FROM sums

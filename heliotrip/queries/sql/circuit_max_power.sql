-- uses: interval_power
SELECT c_id, max(power_kw) AS max_power FROM interval_power GROUP BY c_id

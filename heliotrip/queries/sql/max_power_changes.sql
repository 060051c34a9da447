-- uses: circuit_max_power, merged_circuit_max_power
SELECT c_id, o.max_power AS old_max_power, n.max_power
FROM merged_circuit_max_power n LEFT JOIN circuit_max_power o USING (c_id)

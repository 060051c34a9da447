-- uses: apply_circuit_edits
SELECT * EXCLUDE (cells_edited) FROM apply_circuit_edits WHERE variant = 'clean'

-- uses: raw_milestones
SELECT * FROM raw_milestones

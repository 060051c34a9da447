-- uses: rollup_sites
SELECT * FROM rollup_sites

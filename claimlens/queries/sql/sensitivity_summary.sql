-- uses: case_ranges
SELECT case_id AS scenario_id, * EXCLUDE (kind, case_id) FROM case_ranges WHERE kind = 'scenario'

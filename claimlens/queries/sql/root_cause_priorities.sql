-- uses: case_priorities
SELECT case_id AS scenario_id, * EXCLUDE (kind, case_id) FROM case_priorities WHERE kind = 'scenario'

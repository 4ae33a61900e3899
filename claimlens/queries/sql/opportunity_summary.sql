-- uses: case_opportunities
SELECT case_id AS provider_id, * EXCLUDE (kind, case_id) FROM case_opportunities WHERE kind = 'provider'

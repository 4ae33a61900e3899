-- uses: case_totals
SELECT
    provider_id, own.state, CASE WHEN own.has_own_rates THEN 'state' ELSE 'national' END AS rate_source,
    own.denial_rate, own.total AS total_opportunity, whole.total AS national_opportunity, own.calibration_status
FROM case_totals AS own JOIN case_totals AS whole USING (provider_id, scenario)
WHERE scenario = 'base' AND own.kind = 'local' AND whole.kind = 'provider'

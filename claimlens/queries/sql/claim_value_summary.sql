-- uses: usable_payments, claim_value_derivation
SELECT
    coalesce(round(max(blended), 2), 1336.32) AS claim_value,
    coalesce(round(max(blended) * 0.75, 2), 1002) AS claim_value_low,
    coalesce(round(max(blended) * 1.30, 2), 1737) AS claim_value_high,
    round(max(medicare_allowed_per_unit) FILTER (setting = 'inpatient'), 2) AS unit_inpatient,
    round(max(medicare_allowed_per_unit) FILTER (setting = 'outpatient_procedural'), 2) AS unit_outpatient_procedural,
    round(max(medicare_allowed_per_unit) FILTER (setting = 'outpatient_ancillary'), 2) AS unit_outpatient_ancillary,
    round(max(medicare_allowed_per_unit) FILTER (setting = 'professional'), 2) AS unit_professional,
    (SELECT count(*) FROM usable_payments) AS distinct_source_rows,
    max(blended) IS NOT NULL AS derived
FROM (SELECT *, CASE WHEN setting = 'BLENDED' THEN weighted_contribution END AS blended FROM claim_value_derivation)

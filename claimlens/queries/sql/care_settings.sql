SELECT name, priced_from, COLUMNS(* EXCLUDE (name, priced_from))::DOUBLE
FROM (VALUES
    ('inpatient', 'inpatient', 1.0, 1.0, 2.10, 0.020),
    ('outpatient_procedural', 'outpatient_procedural', 1.0, 1.4, 2.60, 0.015),
    ('outpatient_ancillary', 'professional', 1.9, 3.0, 2.60, 0.300),
    ('professional', 'professional', 1.0, 2.3, 1.40, 0.665)
) AS settings (name, priced_from, uplift, units_per_claim, multiplier, claim_mix_share)

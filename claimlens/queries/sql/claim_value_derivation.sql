-- uses: unit_prices, care_settings
WITH steps AS (
    SELECT
        name AS setting, coalesce(source_rows, 0) AS source_rows, coalesce(observed_units, 0) AS observed_units,
        unit_value * uplift AS medicare_allowed_per_unit,
        medicare_allowed_per_unit * units_per_claim * multiplier AS commercial_allowed_per_claim,
        claim_mix_share, commercial_allowed_per_claim * claim_mix_share AS weighted_contribution
    FROM care_settings LEFT JOIN unit_prices ON unit_prices.setting = priced_from
)
FROM steps
UNION ALL
SELECT 'BLENDED', NULL, NULL, NULL, blended, 1, blended
FROM (SELECT CASE WHEN count(weighted_contribution) = 4 THEN sum(weighted_contribution) END AS blended FROM steps)

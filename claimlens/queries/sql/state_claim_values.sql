-- uses: usable_payments, unit_prices, care_settings, claim_value_derivation
WITH local AS (
    SELECT state, setting AS priced_from, sum(amount) / nullif(sum(volume), 0) AS own
    FROM usable_payments WHERE state IS NOT NULL GROUP BY ALL
), priced AS (
    SELECT *, coalesce(own, unit_value) AS applied
    FROM (SELECT DISTINCT state, unnest((SELECT list(name) FROM care_settings)) AS name FROM local)
    JOIN care_settings USING (name)
    LEFT JOIN local USING (state, priced_from)
    LEFT JOIN unit_prices ON setting = priced_from
)
SELECT
    state,
    max(applied) FILTER (name = 'inpatient') AS unit_inpatient,
    max(applied) FILTER (name = 'outpatient_procedural') AS unit_outpatient_procedural,
    max(applied) FILTER (name = 'professional') AS unit_professional,
    (count(DISTINCT priced_from) FILTER (own IS NULL))::INTEGER AS borrowed_settings,
    CASE WHEN count(applied) = 4 THEN sum(applied * uplift * units_per_claim * multiplier * claim_mix_share) END
        AS claim_value,
    claim_value / (SELECT nullif(weighted_contribution, 0) FROM claim_value_derivation WHERE setting = 'BLENDED')
        AS price_index
FROM priced
GROUP BY state

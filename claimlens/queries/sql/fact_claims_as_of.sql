-- uses: fact_claims_summary, dim_payer
SELECT date_key, version.payer_key, version.issuer_name, version.is_current, fact.* EXCLUDE (date_key, payer_key)
FROM fact_claims_summary AS fact
JOIN dim_payer AS payer ON payer.payer_key = fact.payer_key
JOIN dim_payer AS version
    ON version.issuer_id = payer.issuer_id AND date_key BETWEEN version.valid_from_year AND version.valid_to_year

-- uses: issuer_panel, dim_payer, dim_geography
SELECT
    experience_year AS date_key, payer_key, geo_key, plan_count,
    issuer_claims_received_total AS claims_received,
    issuer_claims_received_in AS claims_received_in_network,
    issuer_claims_received_out AS claims_received_out_of_network,
    issuer_claims_denied_total AS claims_denied,
    issuer_claims_denied_in AS claims_denied_in_network,
    issuer_claims_denied_out AS claims_denied_out_of_network,
    issuer_claims_resubmitted_total AS claims_resubmitted,
    issuer_internal_appeals_filed AS internal_appeals_filed,
    issuer_internal_appeals_overturned AS internal_appeals_overturned,
    issuer_external_appeals_filed AS external_appeals_filed,
    issuer_external_appeals_overturned AS external_appeals_overturned
FROM issuer_panel LEFT JOIN dim_geography USING (state) JOIN dim_payer USING (issuer_id)
WHERE is_current

-- uses: sheet_headers, sheet_columns
WITH places AS (
    SELECT file_id, canonical_field, min(place) AS place
    FROM sheet_columns WHERE canonical_field IS NOT NULL GROUP BY ALL
), body AS (
    SELECT file_id, row_num, plan_year, plan_year - 2 AS experience_year, schema_generation, canonical_field,
        coalesce(cells[place], '') AS cell
    FROM sheet_rows JOIN sheet_headers USING (file_id, plan_year) JOIN places USING (file_id)
    WHERE row_num > header_row
)
SELECT * FROM (
    PIVOT body ON canonical_field IN (
        'issuer_id', 'plan_id', 'state', 'issuer_name', 'plan_type', 'metal_level', 'product_type', 'sadp_only',
        'issuer_new_to_exchange', 'plan_new_or_returning', 'market', 'exchange_type', 'url_claims_policy',
        'issuer_claims_received_total', 'issuer_claims_received_in', 'issuer_claims_received_out',
        'issuer_claims_denied_total', 'issuer_claims_denied_in', 'issuer_claims_denied_out',
        'issuer_claims_resubmitted_in', 'issuer_claims_resubmitted_out', 'issuer_internal_appeals_filed',
        'issuer_internal_appeals_overturned', 'issuer_external_appeals_filed', 'issuer_external_appeals_overturned',
        'plan_claims_received_total', 'plan_claims_received_in', 'plan_claims_received_out',
        'plan_claims_denied_total', 'plan_claims_denied_in', 'plan_claims_denied_out', 'plan_claims_resubmitted_in',
        'plan_claims_resubmitted_out', 'den_referral_required', 'den_out_of_network', 'den_service_excluded',
        'den_med_nec_other', 'den_med_nec_behavioral', 'den_benefit_limit', 'den_member_not_covered',
        'den_investigational', 'den_administrative', 'den_other', 'avg_monthly_enrollment',
        'avg_monthly_disenrollment'
    ) USING max(cell)
)
WHERE issuer_id <> '' AND plan_id <> ''

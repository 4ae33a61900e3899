-- uses: filed_lines, filed_cells
WITH counts AS (
    PIVOT (SELECT line_id, field, amount FROM filed_cells) ON field IN (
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
    ) USING max(amount) GROUP BY line_id
), totals AS (
    SELECT
        * REPLACE (
            coalesce(issuer_claims_received_total, list_sum([issuer_claims_received_in, issuer_claims_received_out]))
                AS issuer_claims_received_total,
            coalesce(issuer_claims_denied_total, list_sum([issuer_claims_denied_in, issuer_claims_denied_out]))
                AS issuer_claims_denied_total,
            coalesce(plan_claims_received_total, list_sum([plan_claims_received_in, plan_claims_received_out]))
                AS plan_claims_received_total,
            coalesce(plan_claims_denied_total, list_sum([plan_claims_denied_in, plan_claims_denied_out]))
                AS plan_claims_denied_total
        ),
        list_sum([issuer_claims_resubmitted_in, issuer_claims_resubmitted_out]) AS issuer_claims_resubmitted_total,
        list_sum([plan_claims_resubmitted_in, plan_claims_resubmitted_out]) AS plan_claims_resubmitted_total,
        list_sum([*COLUMNS('^den_')]) AS plan_denials_classified
    FROM counts
), attributes AS (
    SELECT
        line_id, plan_year, plan_year - 2 AS experience_year,
        CASE WHEN plan_year < 2024 THEN 'GEN1' WHEN plan_year = 2024 THEN 'GEN2' ELSE 'GEN3' END AS schema_generation,
        issuer_id, plan_id,
        nullif(upper(regexp_replace(state, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), '') AS state,
        issuer_name,
        nullif(upper(regexp_replace(plan_type, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), '') AS plan_type,
        nullif(array_to_string([
            upper(part[1]) || lower(part[2:])
            FOR part IN regexp_extract_all(
                regexp_replace(metal_level, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '\pL+|\PL+')
        ], ''), '') AS metal_level,
        product_type, sadp_only, issuer_new_to_exchange, plan_new_or_returning, market, exchange_type, url_claims_policy
    FROM filed_lines
)
SELECT
    *,
    coalesce(abs(plan_denials_classified - plan_claims_denied_total)
        <= 0.02::DOUBLE * greatest(plan_claims_denied_total, 1), false) AS reason_reconciles,
    CASE WHEN plan_claims_received_total >= 100 AND plan_claims_denied_total <= plan_claims_received_total
        THEN plan_claims_denied_total / plan_claims_received_total END AS denial_rate,
    CASE WHEN plan_claims_received_in >= 100 AND plan_claims_denied_in <= plan_claims_received_in
        THEN plan_claims_denied_in / plan_claims_received_in END AS denial_rate_in,
    CASE WHEN plan_claims_received_out >= 100 AND plan_claims_denied_out <= plan_claims_received_out
        THEN plan_claims_denied_out / plan_claims_received_out END AS denial_rate_out
FROM attributes JOIN totals USING (line_id)

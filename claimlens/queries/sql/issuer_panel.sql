-- uses: plan_panel
WITH first_lines AS (
    SELECT plan_year, issuer_id, experience_year, schema_generation, issuer_name, state,
        COLUMNS('^issuer_(claims|internal|external)')
    FROM plan_panel
    QUALIFY row_number() OVER (PARTITION BY plan_year, issuer_id ORDER BY line_id) = 1
), plans AS (
    SELECT
        plan_year, issuer_id, count(DISTINCT plan_id) AS plan_count,
        coalesce(sum(plan_claims_received_total), 0) AS plan_claims_received,
        coalesce(sum(plan_claims_denied_total), 0) AS plan_claims_denied,
        coalesce(sum(COLUMNS('^den_.*')), 0) AS "\0"
    FROM plan_panel
    GROUP BY plan_year, issuer_id
)
SELECT
    *,
    CASE WHEN issuer_claims_received_total >= 100 AND issuer_claims_denied_total <= issuer_claims_received_total
        THEN issuer_claims_denied_total / issuer_claims_received_total END AS denial_rate,
    CASE WHEN issuer_claims_denied_total >= 100 AND issuer_internal_appeals_filed <= issuer_claims_denied_total
        THEN issuer_internal_appeals_filed / issuer_claims_denied_total END AS appeal_rate,
    CASE WHEN issuer_internal_appeals_filed >= 10
        AND issuer_internal_appeals_overturned <= issuer_internal_appeals_filed
        THEN issuer_internal_appeals_overturned / issuer_internal_appeals_filed END AS internal_overturn_rate,
    CASE WHEN issuer_external_appeals_filed >= 10
        AND issuer_external_appeals_overturned <= issuer_external_appeals_filed
        THEN issuer_external_appeals_overturned / issuer_external_appeals_filed END AS external_overturn_rate
FROM first_lines JOIN plans USING (plan_year, issuer_id)

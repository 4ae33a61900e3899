-- uses: screened_scenarios, claim_value_summary, national_funnel, latest_issuers
-- Every kind of case that is valued, each as it stands and with each assumption at its two bounds.
WITH national AS (
    SELECT [denial_rate, resubmission_rate, appeal_rate, internal_overturn_rate] AS rates, experience_year
    FROM national_funnel ORDER BY experience_year DESC LIMIT 1
), states AS (
    SELECT state, [
        coalesce(sum(issuer_claims_denied_total), 0) / nullif(sum(issuer_claims_received_total), 0),
        sum(issuer_claims_resubmitted_total) / nullif(sum(issuer_claims_denied_total), 0),
        coalesce(sum(issuer_internal_appeals_filed), 0) / nullif(sum(issuer_claims_denied_total), 0),
        coalesce(sum(issuer_internal_appeals_overturned), 0) / nullif(sum(issuer_internal_appeals_filed), 0)
    ] AS own_rates
    FROM latest_issuers GROUP BY state HAVING list_count(own_rates) = 4
), providers AS (
    SELECT provider_id AS case_id, provider_id, annual_claims,
        nullif(upper(regexp_replace(state, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), '') AS state
    FROM provider_profiles WHERE annual_claims > 0
), cases AS (
    SELECT 'scenario' AS kind, scenario_id AS case_id, provider_id, claims AS annual_claims, given
    FROM screened_scenarios WHERE status = 'ok'
    UNION ALL BY NAME
    SELECT 'provider' AS kind, * FROM providers
    UNION ALL BY NAME
    SELECT 'local' AS kind, * FROM providers LEFT JOIN states USING (state)
    UNION ALL BY NAME
    SELECT 'standard' AS kind, 0 AS case_id, 184000 AS annual_claims, [claim_value] AS given, claim_value_low,
        claim_value_high
    FROM claim_value_summary
), variants AS (
    SELECT *, unnest([
        {place: 0, assumption: 'BASE CASE', scenario: 'base', assumed_value: NULL::DOUBLE},
        {place: 1, assumption: 'avg_allowed_amount_per_claim', scenario: 'low',
            assumed_value: coalesce(claim_value_low, 1002)},
        {place: 1, assumption: 'avg_allowed_amount_per_claim', scenario: 'high',
            assumed_value: coalesce(claim_value_high, 1737)},
        {place: 2, assumption: 'appeal_cost_per_hour', scenario: 'low', assumed_value: 45},
        {place: 2, assumption: 'appeal_cost_per_hour', scenario: 'high', assumed_value: 90},
        {place: 3, assumption: 'collection_rate_on_overturn', scenario: 'low', assumed_value: 0.85},
        {place: 3, assumption: 'collection_rate_on_overturn', scenario: 'high', assumed_value: 0.99},
        {place: 4, assumption: 'resubmission_success_rate', scenario: 'low', assumed_value: 0.4},
        {place: 4, assumption: 'resubmission_success_rate', scenario: 'high', assumed_value: 0.7},
        {place: 5, assumption: 'rework_touch_cost', scenario: 'low', assumed_value: 12},
        {place: 5, assumption: 'rework_touch_cost', scenario: 'high', assumed_value: 45},
        {place: 6, assumption: 'denial_value_at_risk_share', scenario: 'low', assumed_value: 0.15},
        {place: 6, assumption: 'denial_value_at_risk_share', scenario: 'high', assumed_value: 0.4}
    ], recursive := true)
    FROM (SELECT *, coalesce(own_rates, (SELECT rates FROM national)) AS rates FROM cases WHERE EXISTS (FROM national))
)
SELECT
    kind, case_id, provider_id, state, own_rates IS NOT NULL AS has_own_rates, assumption, scenario, assumed_value,
    annual_claims,
    CASE WHEN place = 1 THEN assumed_value ELSE coalesce(given[1], 1336.32) END AS avg_allowed_amount_per_claim,
    CASE WHEN place = 2 THEN assumed_value ELSE coalesce(given[2], 62) END AS appeal_cost_per_hour,
    CASE WHEN place = 3 THEN assumed_value ELSE coalesce(given[3], 0.94) END AS collection_rate_on_overturn,
    CASE WHEN place = 4 THEN assumed_value ELSE coalesce(given[4], 0.55) END AS resubmission_success_rate,
    CASE WHEN place = 5 THEN assumed_value ELSE coalesce(given[5], 25) END AS rework_touch_cost,
    CASE WHEN place = 6 THEN assumed_value ELSE coalesce(given[6], 0.25) END AS denial_value_at_risk_share,
    (SELECT experience_year FROM national) AS rate_basis_year,
    rates[1] AS denial_rate, rates[2] AS resubmission_rate, rates[3] AS appeal_rate, rates[4] AS internal_overturn_rate,
    annual_claims * denial_rate AS total_denials,
    greatest(0, coalesce(1 - resubmission_rate * resubmission_success_rate - appeal_rate * internal_overturn_rate, 0))
        AS write_off_share,
    avg_allowed_amount_per_claim * denial_value_at_risk_share AS at_risk_per_denial,
    annual_claims * avg_allowed_amount_per_claim AS gross_claim_value,
    total_denials * write_off_share * at_risk_per_denial AS denial_write_off,
    denial_write_off / nullif(gross_claim_value, 0) AS denial_loss_pct_of_revenue,
    CASE WHEN denial_loss_pct_of_revenue BETWEEN 0.03 AND 0.05 THEN 'PASS' ELSE 'FAIL' END AS calibration_status
FROM variants

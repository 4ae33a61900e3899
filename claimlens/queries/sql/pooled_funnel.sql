-- uses: issuer_panel
SELECT
    coalesce(sum(issuer_claims_received_total), 0) AS claims_received,
    coalesce(sum(issuer_claims_denied_total), 0) AS claims_denied,
    claims_denied / nullif(claims_received, 0) AS denial_rate,
    coalesce(sum(filed), 0) / nullif(claims_denied, 0) AS appeal_rate,
    coalesce(sum(issuer_internal_appeals_overturned), 0) / nullif(sum(filed), 0) AS overturn_rate,
    claims_denied - coalesce(sum(filed), 0) AS denials_never_appealed,
    denials_never_appealed / nullif(claims_denied, 0) AS share_never_appealed,
    coalesce(array_to_string(list_sort(list(DISTINCT experience_year) FILTER (reporting)), ','), '') AS reporting_years,
    coalesce(sum(issuer_claims_resubmitted_total), 0) AS claims_resubmitted,
    coalesce(sum(issuer_claims_denied_total) FILTER (reporting), 0) AS denied_in_reporting_years,
    claims_resubmitted / nullif(denied_in_reporting_years, 0) AS resubmission_rate
FROM (
    SELECT *, issuer_internal_appeals_filed AS filed,
        count(issuer_claims_resubmitted_total) OVER (PARTITION BY experience_year) > 0 AS reporting
    FROM issuer_panel
)

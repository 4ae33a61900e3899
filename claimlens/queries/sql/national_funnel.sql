-- uses: issuer_panel
SELECT
    experience_year, count(*) AS issuers,
    coalesce(sum(issuer_claims_received_total), 0) AS claims_received,
    coalesce(sum(issuer_claims_denied_total), 0) AS claims_denied,
    sum(issuer_claims_resubmitted_total) AS claims_resubmitted,
    coalesce(sum(issuer_internal_appeals_filed), 0) AS internal_appeals_filed,
    coalesce(sum(issuer_internal_appeals_overturned), 0) AS internal_appeals_overturned,
    coalesce(sum(issuer_external_appeals_filed), 0) AS external_appeals_filed,
    coalesce(sum(issuer_external_appeals_overturned), 0) AS external_appeals_overturned,
    claims_denied / nullif(claims_received, 0) AS denial_rate,
    claims_resubmitted / nullif(claims_denied, 0) AS resubmission_rate,
    internal_appeals_filed / nullif(claims_denied, 0) AS appeal_rate,
    internal_appeals_overturned / nullif(internal_appeals_filed, 0) AS internal_overturn_rate,
    external_appeals_overturned / nullif(external_appeals_filed, 0) AS external_overturn_rate,
    claims_denied - internal_appeals_filed AS denials_never_appealed,
    denials_never_appealed / nullif(claims_denied, 0) AS share_denials_never_appealed
FROM issuer_panel
GROUP BY experience_year

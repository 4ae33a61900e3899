-- uses: issuer_panel
SELECT
    ['year_state', 'year', 'state', 'all'][grouping(experience_year, state) + 1] AS grain, experience_year, state,
    sum(issuer_claims_received_total) AS claims_received, sum(issuer_claims_denied_total) AS claims_denied,
    sum(issuer_claims_resubmitted_total) AS claims_resubmitted, sum(issuer_internal_appeals_filed) AS appeals_filed,
    sum(issuer_internal_appeals_overturned) AS appeals_overturned,
    claims_denied / nullif(claims_received, 0) AS denial_rate,
    claims_resubmitted / nullif(claims_denied, 0) AS resubmission_rate,
    appeals_filed / nullif(claims_denied, 0) AS appeal_rate,
    appeals_overturned / nullif(appeals_filed, 0) AS overturn_rate,
    coalesce(claims_denied - appeals_filed, claims_denied, -appeals_filed) AS denials_never_appealed,
    denials_never_appealed / nullif(claims_denied, 0) AS share_never_appealed
FROM issuer_panel
GROUP BY CUBE (experience_year, state)
HAVING count(*) > 0

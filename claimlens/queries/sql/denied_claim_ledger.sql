-- uses: denied_claims
SELECT
    claim_id, provider_id, issuer_id, experience_year, denied_on, filed_reason, denial_reason, root_cause, owner,
    allowed_amount, denied_amount, resubmissions, appeals,
    CASE WHEN overturned THEN 'overturned' WHEN reworked THEN 'reworked'
        WHEN resubmissions > 0 OR appeals > 0 THEN 'upheld' ELSE 'unworked' END AS outcome,
    recovered_amount, recovered_on
FROM denied_claims LEFT JOIN reason_taxonomy USING (denial_reason)

-- uses: line_denials
SELECT issuer_id, denial_reason, sum(denials) AS denials, sum(sum(denials)) OVER (PARTITION BY issuer_id) AS all_reasons
FROM line_denials
WHERE reason_reconciles
GROUP BY issuer_id, denial_reason

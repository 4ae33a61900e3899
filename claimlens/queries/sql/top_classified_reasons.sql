-- uses: issuer_reasons
SELECT
    issuer_id, (row_number() OVER (PARTITION BY issuer_id ORDER BY denials DESC, denial_reason))::INTEGER AS rank,
    denial_reason, denials, denials / all_reasons AS share_of_denials,
    coalesce(other, 0) / all_reasons AS unclassified_share
FROM issuer_reasons
LEFT JOIN (SELECT issuer_id, denials AS other FROM issuer_reasons WHERE denial_reason = 'den_other') USING (issuer_id)
WHERE denial_reason <> 'den_other'
QUALIFY rank <= 3

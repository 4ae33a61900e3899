-- uses: case_totals
SELECT
    kind, case_id, provider_id, base_total, min(total) AS range_low, max(total) AS range_high,
    first(assumption ORDER BY abs(total - base_total) DESC, assumption) FILTER (scenario <> 'base')
        AS most_sensitive_assumption,
    max(abs(total - base_total)) / nullif(base_total, 0) AS max_swing
FROM case_totals
GROUP BY kind, case_id, provider_id, base_total

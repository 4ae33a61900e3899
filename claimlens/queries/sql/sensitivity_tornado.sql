-- uses: case_totals
SELECT *, CASE WHEN scenario <> 'base' THEN max(abs(pct_change)) OVER (PARTITION BY provider_id, assumption) END
    AS max_swing
FROM (
    SELECT provider_id, assumption, scenario, assumed_value, total AS total_opportunity,
        CASE WHEN scenario = 'base' THEN 0 ELSE (total - base_total) / nullif(base_total, 0) END AS pct_change
    FROM case_totals
    WHERE kind = 'provider'
)

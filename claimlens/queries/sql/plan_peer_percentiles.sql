-- uses: plan_panel
SELECT
    line_id, plan_id, experience_year, metal_level, denial_rate, count(*) OVER peer_group AS peers,
    (rank() OVER (peer_group ORDER BY denial_rate) + count(*) OVER (peer_group ORDER BY denial_rate)) / 2 / peers
        AS pct_denial_rate,
    median(denial_rate) OVER peer_group AS peer_median,
    (denial_rate - peer_median) * plan_claims_received_total AS excess_denials
FROM plan_panel
WHERE denial_rate IS NOT NULL
WINDOW peer_group AS (PARTITION BY experience_year, metal_level)

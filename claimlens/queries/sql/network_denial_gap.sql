-- uses: plan_panel
SELECT *, denied_in / received_in AS denial_rate_in, denied_out / received_out AS denial_rate_out,
    denial_rate_out / nullif(denial_rate_in, 0) AS out_to_in_ratio
FROM (
    SELECT
        experience_year, coalesce(plan_type, 'Unknown') AS plan_type, count(*) AS plan_lines,
        sum(plan_claims_received_in) AS received_in, sum(plan_claims_denied_in) AS denied_in,
        sum(plan_claims_received_out) AS received_out, sum(plan_claims_denied_out) AS denied_out
    FROM plan_panel
    WHERE denial_rate_in + denial_rate_out IS NOT NULL
    GROUP BY ALL
)

-- uses: line_denials
SELECT
    experience_year, coalesce(state, 'Unknown') AS state, owner AS accountable_owner, sum(denials) AS denials,
    sum(denials * preventability) AS preventable_denials,
    sum(denials * appealability * effort_hours) AS appeal_effort_hours
FROM line_denials JOIN reason_taxonomy USING (denial_reason)
GROUP BY ALL

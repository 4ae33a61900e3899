-- uses: denied_claims, case_totals, reason_mix
WITH observed AS (
    SELECT provider_id, count(*) AS claims, histogram(denial_reason) AS traced,
        count_if(resubmissions > 0) AS resubmitted, count_if(appeals > 0) AS appealed,
        count_if(reworked) AS reworks, count_if(overturned) AS overturns
    FROM denied_claims GROUP BY provider_id
), applied AS (
    SELECT
        provider_id, coalesce(claims, 0) AS denied, traced, denial_rate, total_denials, total AS national,
        CASE WHEN claims >= 100 THEN resubmitted / claims ELSE resubmission_rate END AS resubmitting,
        CASE WHEN claims >= 100 THEN appealed / claims ELSE appeal_rate END AS appealing,
        CASE WHEN appealed >= 10 THEN overturns / appealed ELSE internal_overturn_rate END AS overturning,
        CASE WHEN resubmitted >= 100 THEN reworks / resubmitted ELSE 0.55 END AS succeeding,
        greatest(1 - resubmitting * succeeding - appealing * overturning, 0) AS written_off
    FROM case_totals LEFT JOIN observed USING (provider_id)
    WHERE kind = 'provider' AND scenario = 'base'
), valued AS (
    SELECT
        *,
        CASE WHEN denied >= 100 THEN coalesce(traced[denial_reason], 0) / denied ELSE share_of_denials END AS part,
        greatest(total_denials * part * (appealability - appealing), 0) * (effort_hours > 0)::INT
            * greatest(overturning * 1336.32 * 0.25 * 0.94 - effort_hours * 62, 0) AS recovered,
        total_denials * part * preventability * (1336.32 * 0.25 * written_off + resubmitting * 25) AS prevented
    FROM (SELECT *, unnest((SELECT list(denial_reason) FROM reason_mix)) AS denial_reason FROM applied)
    JOIN reason_mix USING (denial_reason)
)
SELECT
    provider_id, denied AS denied_claims, CASE WHEN denied >= 100 THEN 'provider' ELSE 'national' END AS mix_source,
    max(part) FILTER (denial_reason = 'den_other') AS unclassified_share,
    resubmitting AS resubmission_rate, appealing AS appeal_rate, overturning AS internal_overturn_rate,
    succeeding AS resubmission_success_rate,
    coalesce(sum(recovered + prevented), 0) AS total_opportunity, national AS national_opportunity,
    CASE WHEN denial_rate * written_off * 0.25 BETWEEN 0.03 AND 0.05 THEN 'PASS' ELSE 'FAIL' END AS calibration_status
FROM valued
GROUP BY ALL

-- uses: fact_claims_summary, fact_denials, dim_date, dim_payer, dim_plan, dim_geography, dim_denial_reason
-- Where a report's attribute doesn't reach a fact, that fact has the single member '*'.
WITH claims AS (
    SELECT *, unnest([
        {report: 'state', member: coalesce(dim_geography.state, 'Unknown')},
        {report: 'owner', member: '*'},
        {report: 'payer', member: coalesce(nullif(issuer_name, ''), 'Unknown')}
    ], recursive := true)
    FROM fact_claims_summary JOIN dim_payer USING (payer_key) LEFT JOIN dim_geography USING (geo_key)
), payers AS (
    SELECT report, date_key, member, sum(claims_received) AS received, sum(claims_denied) AS denied,
        sum(claims_resubmitted) AS resubmitted, sum(internal_appeals_filed) AS filed,
        sum(internal_appeals_overturned) AS overturned
    FROM claims GROUP BY report, date_key, member, issuer_id
), claim_groups AS (
    SELECT report, date_key, member, sum(received) AS received, sum(denied) AS denied, sum(resubmitted) AS resubmitted,
        sum(filed) AS filed, sum(overturned) AS overturned, sum(denied) / nullif(sum(received), 0) AS rate,
        median(denied / nullif(received, 0)) AS usual
    FROM payers GROUP BY report, date_key, member
), reasons AS (
    SELECT *, unnest([
        {report: 'state', member: coalesce(dim_geography.state, 'Unknown'), counted: metal_level = 'Silver',
            shown: denial_reason_code <> 'den_other'},
        {report: 'owner', member: coalesce(nullif(accountable_owner, ''), 'Unknown'),
            counted: plan_type IN ('HMO', 'EPO'), shown: true},
        {report: 'payer', member: '*', counted: true, shown: true}
    ], recursive := true)
    FROM fact_denials JOIN dim_plan USING (plan_key) JOIN dim_denial_reason USING (reason_key)
    LEFT JOIN dim_geography USING (geo_key)
), denial_groups AS (
    SELECT report, date_key, member, sum(denials) FILTER (shown) AS chosen,
        CASE WHEN report = 'owner' THEN sum(sum(denials)) OVER (PARTITION BY report, date_key)
            ELSE sum(denials) END AS of_any_reason,
        sum(denials) FILTER (shown AND reason_reconciles) AS reconciling,
        sum(denials * preventability) FILTER (shown) AS preventable,
        sum(denials * appealability * effort_hours_per_appeal) FILTER (shown) AS hours
    FROM reasons WHERE counted GROUP BY report, date_key, member
), members AS (
    SELECT report, date_key, member FROM claim_groups WHERE report <> 'owner'
    UNION
    SELECT report, date_key, member FROM denial_groups WHERE report <> 'payer' AND chosen IS NOT NULL
)
SELECT
    m.report, m.date_key AS experience_year, m.member, c.received AS claims_received, c.denied AS claims_denied,
    c.resubmitted AS claims_resubmitted, c.filed AS appeals_filed, c.overturned AS appeals_overturned,
    c.rate AS denial_rate, c.resubmitted / nullif(c.denied, 0) AS resubmission_rate,
    c.filed / nullif(c.denied, 0) AS appeal_rate, c.overturned / nullif(c.filed, 0) AS overturn_rate,
    coalesce(c.denied - c.filed, c.denied, -c.filed) AS denials_never_appealed,
    denials_never_appealed / nullif(c.denied, 0) AS share_never_appealed, c.usual AS median_payer_denial_rate,
    c.rate - c.usual AS excess_denial_rate, (c.rate - c.usual) * c.received AS excess_denials,
    chosen AS denials, chosen / of_any_reason AS reason_share, reconciling AS denials_reconciling,
    preventable AS preventable_denials, hours AS appeal_effort_hours, c.rate - earlier.rate AS denial_rate_yoy
FROM members m
LEFT JOIN claim_groups c
    ON c.report = m.report AND c.date_key = m.date_key AND c.member = if(m.report = 'owner', '*', m.member)
LEFT JOIN claim_groups earlier
    ON earlier.report = c.report AND earlier.date_key = c.date_key - 1 AND earlier.member = c.member
LEFT JOIN denial_groups d
    ON d.report = m.report AND d.date_key = m.date_key AND d.member = if(m.report = 'payer', '*', m.member)
WHERE m.report <> 'state' OR m.date_key IN (SELECT date_key FROM dim_date WHERE is_latest)

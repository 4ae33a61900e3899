WITH decisions AS (
    SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY posted_at, remit_id) AS turn,
        coalesce(isfinite(paid_amount) AND paid_amount > 0, false) AS pays
    FROM (SELECT DISTINCT ON (remit_id) * FROM remittance_lines)
    WHERE claim_id IS NOT NULL AND step IN ('denial', 'resubmission', 'appeal')
), denials AS (
    FROM decisions WHERE step = 'denial' QUALIFY turn = min(turn) OVER (PARTITION BY claim_id)
), unpaid AS (
    SELECT claim_id, amount, regexp_replace(code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS code
    FROM (SELECT claim_id, unnest(adjustments, recursive := true) FROM denials)
    WHERE isfinite(amount) AND amount > 0
), traced AS (
    SELECT claim_id, sum(amount) AS denied,
        first(denial_reason ORDER BY amount DESC, code) FILTER (denial_reason IS NOT NULL) AS reason
    FROM unpaid LEFT JOIN adjustment_codes USING (code) GROUP BY claim_id
)
SELECT
    d.claim_id, d.provider_id, d.issuer_id, d.experience_year, d.posted_at::DATE AS denied_on, d.filed_reason,
    coalesce(reason, 'den_other') AS denial_reason,
    CASE WHEN isfinite(d.allowed_amount) THEN d.allowed_amount END AS allowed_amount,
    coalesce(denied, 0) AS denied_amount,
    count(*) FILTER (f.step = 'resubmission') AS resubmissions,
    count(*) FILTER (f.step = 'appeal') AS appeals,
    count(*) FILTER (f.step = 'resubmission' AND f.pays) > 0 AS reworked,
    count(*) FILTER (f.step = 'appeal' AND f.pays) > 0 AS overturned,
    coalesce(sum(f.paid_amount) FILTER (f.pays), 0) AS recovered_amount,
    (min(f.posted_at) FILTER (f.pays))::DATE AS recovered_on
FROM denials d
LEFT JOIN traced ON traced.claim_id = d.claim_id
LEFT JOIN (FROM decisions WHERE step <> 'denial') f ON f.claim_id = d.claim_id AND f.turn > d.turn
GROUP BY ALL

-- uses: filed_lines, issuer_panel
WITH RECURSIVE hosts AS (
    SELECT DISTINCT issuer_id, regexp_replace(regexp_replace(regexp_replace(
        lower(regexp_replace(url_claims_policy, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')),
        '^https?://', ''), '^www\.', ''), '(?s)[/?#:].*', '') AS host
    FROM filed_lines
    WHERE contains(host, '.')
), ties AS (
    SELECT issuer_id, min(issuer_id) OVER (PARTITION BY host) AS lowest FROM hosts
), links AS (
    SELECT issuer_id AS one, lowest AS other FROM ties UNION SELECT lowest, issuer_id FROM ties
), reached (issuer_id, origin) AS (
    SELECT issuer_id, issuer_id FROM filed_lines
    UNION
    SELECT other, origin FROM reached JOIN links ON issuer_id = one WHERE origin < other
), members AS (
    SELECT issuer_id, min(origin) AS family_id FROM reached GROUP BY issuer_id
)
SELECT issuer_id, family_id, family_size, family_denial_rate
FROM members JOIN (
    SELECT family_id, count(DISTINCT issuer_id) AS family_size,
        coalesce(sum(issuer_claims_denied_total), 0) / nullif(sum(issuer_claims_received_total), 0)
            AS family_denial_rate
    FROM members JOIN issuer_panel USING (issuer_id)
    GROUP BY family_id
) USING (family_id)

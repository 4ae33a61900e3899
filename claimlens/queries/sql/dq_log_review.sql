SELECT rank() OVER (ORDER BY severity_order, dq_id) AS review_rank, *
FROM (
    SELECT CASE severity WHEN 'Critical' THEN 0 WHEN 'High' THEN 1 WHEN 'Medium' THEN 2 ELSE 9 END AS severity_order, *
    FROM prior_findings
    WHERE severity IS DISTINCT FROM 'Low'
)

-- uses: requests, domain_margins
WITH accepted AS (
    SELECT request_id, list(role_name ORDER BY role_order, role_name) AS roles
    FROM domain_margins WHERE model_kind = 'bank' AND margin > 0 GROUP BY request_id
)
SELECT request_id, candidate_id, coalesce(roles, []) AS matched_roles
FROM requests LEFT JOIN accepted USING (request_id)

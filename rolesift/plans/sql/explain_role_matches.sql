-- uses: resume_role_scores, segment_resumes_with_domain_terms, keyword_gains
WITH found AS (
    SELECT request_id, role_name, list(keyword ORDER BY gain DESC, keyword) AS found_keywords
    FROM (SELECT DISTINCT request_id, unnest(tokens) AS keyword FROM segment_resumes_with_domain_terms)
    JOIN keyword_gains USING (keyword)
    GROUP BY request_id, role_name
)
SELECT request_id, role_name, margin, coalesce(found_keywords, []) AS found_keywords
FROM resume_role_scores LEFT JOIN found USING (request_id, role_name)
WHERE prediction = 1

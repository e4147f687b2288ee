-- uses: resume_role_scores, segment_resumes_with_domain_terms, keyword_gains
SELECT request_id, role_name, margin, keyword AS missing_keyword, gain
FROM resume_role_scores JOIN segment_resumes_with_domain_terms USING (request_id)
JOIN keyword_gains USING (role_name)
WHERE prediction = 0 AND NOT list_contains(tokens, keyword) AND margin + gain > 0
QUALIFY row_number() OVER (PARTITION BY request_id, role_name ORDER BY gain DESC, keyword) = 1

-- uses: match_resumes_to_roles
SELECT request_id, resumes.candidate_id, received_at, matched_roles
FROM resumes JOIN match_resumes_to_roles USING (request_id)

-- uses: latest_requests, match_resumes_to_roles
SELECT latest_requests.*, matched_roles FROM latest_requests JOIN match_resumes_to_roles USING (request_id)

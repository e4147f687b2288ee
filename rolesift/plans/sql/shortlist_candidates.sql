-- uses: latest_requests, resume_role_scores
SELECT role_name,
       row_number() OVER (PARTITION BY role_name ORDER BY round(margin, 9) DESC, candidate_id)::INTEGER AS ranking,
       candidate_id, request_id, probability
FROM latest_requests JOIN resume_role_scores USING (request_id) WHERE prediction = 1 QUALIFY ranking <= 50

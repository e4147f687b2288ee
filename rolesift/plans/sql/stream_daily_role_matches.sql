-- uses: requests, resume_role_scores
SELECT make_timestamp(epoch_us(received_at))::DATE AS received_on, role_name,
       count(*) AS n_requests, sum(prediction)::BIGINT AS n_matched
FROM requests JOIN resume_role_scores USING (request_id) GROUP BY ALL

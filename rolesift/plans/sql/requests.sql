-- The résumés without repeated deliveries.
SELECT DISTINCT request_id, candidate_id, received_at, resume_text FROM resumes

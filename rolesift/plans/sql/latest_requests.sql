-- Each known candidate's newest request.
-- uses: requests
SELECT candidate_id, request_id, received_at FROM requests WHERE candidate_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY candidate_id ORDER BY received_at DESC, request_id DESC) = 1

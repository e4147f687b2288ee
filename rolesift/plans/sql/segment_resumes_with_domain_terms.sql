-- uses: requests, merge_lexicons
WITH texts AS (SELECT request_id AS id, resume_text AS text FROM requests), lexicon AS (SELECT * FROM merge_lexicons)
SELECT id AS request_id, tokens FROM {best_cuts}

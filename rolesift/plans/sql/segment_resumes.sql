-- Each request's tokens under the general lexicon.
-- uses: requests, base_words
WITH texts AS (SELECT request_id AS id, resume_text AS text FROM requests), lexicon AS (SELECT * FROM base_words)
SELECT id AS request_id, tokens FROM {best_cuts}

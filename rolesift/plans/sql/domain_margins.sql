-- Each request's margin under each deployed model, cut with the domain dictionaries added.
-- uses: segment_resumes_with_domain_terms
WITH segmented AS (SELECT request_id AS id, tokens FROM segment_resumes_with_domain_terms)
SELECT id AS request_id, * EXCLUDE (id) FROM {model_margins}

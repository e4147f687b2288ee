-- Each request's margin under each deployed model, cut under the general lexicon.
-- uses: segment_resumes
WITH segmented AS (SELECT request_id AS id, tokens FROM segment_resumes)
SELECT id AS request_id, * EXCLUDE (id) FROM {model_margins}

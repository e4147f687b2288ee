-- uses: clean_postings, merge_lexicons, requests, resume_role_scores
WITH texts AS (SELECT posting_id AS id, title, description AS text FROM clean_postings),
lexicon AS (SELECT * FROM merge_lexicons),
segmented AS {best_cuts},
demand AS (
    SELECT role_name, count(*) AS postings, count(DISTINCT title) AS titles
    FROM {model_margins} JOIN texts USING (id) WHERE margin > 0 GROUP BY role_name
),
supply AS (
    SELECT role_name, count(DISTINCT candidate_id) AS candidates
    FROM resume_role_scores JOIN requests USING (request_id) WHERE prediction = 1 GROUP BY role_name
)
SELECT role_name, coalesce(postings, 0) AS n_postings, coalesce(titles, 0) AS n_titles,
       coalesce(candidates, 0) AS n_candidates, coalesce(candidates, 0) / postings AS candidates_per_posting
FROM role_models LEFT JOIN demand USING (role_name) LEFT JOIN supply USING (role_name)
WHERE model_kind = 'bank'

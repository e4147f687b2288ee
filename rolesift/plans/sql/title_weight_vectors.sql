-- uses: word_uses, title_vocabulary, ranked_title_weights
WITH filled AS (
    SELECT title, list(term_id ORDER BY term_id) AS term_ids, list(score ORDER BY term_id) AS scores,
           list(term ORDER BY term_id) AS terms
    FROM ranked_title_weights GROUP BY title
)
SELECT title, (SELECT count(*) FROM title_vocabulary)::INTEGER AS vector_size,
       coalesce(term_ids, []) AS term_ids, coalesce(scores, []) AS scores,
       map(coalesce(terms, []), coalesce(scores, [])) AS weights
FROM (SELECT DISTINCT title FROM word_uses) LEFT JOIN filled USING (title)

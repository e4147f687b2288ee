-- uses: title_term_weights
SELECT term, max(score) AS max_score, first(title ORDER BY score DESC, title) AS title
FROM title_term_weights GROUP BY term

-- The score and ranking of every vocabulary word in every title.
-- uses: title_counts
WITH counts AS (SELECT * FROM title_counts)
SELECT document AS title, term, term_id, tf, score, ranking FROM {ranked_weights}

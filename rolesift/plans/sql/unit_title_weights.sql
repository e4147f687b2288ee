-- The positive weights of each title, scaled to length 1.
-- uses: title_term_weights
SELECT title, term, score / sqrt(sum(score * score) OVER (PARTITION BY title)) AS weight
FROM title_term_weights WHERE score > 0

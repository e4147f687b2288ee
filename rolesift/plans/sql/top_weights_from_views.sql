-- uses: title_term_weights
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, title, term)::INTEGER AS ranking, title, term, score
FROM title_term_weights QUALIFY ranking <= 10

-- uses: ranked_title_weights
SELECT title, term, tf, score, ranking FROM ranked_title_weights WHERE ranking <= 20

-- uses: ranked_title_weights
SELECT title, term, tf, score FROM ranked_title_weights

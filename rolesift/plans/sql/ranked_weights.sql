-- The vocabulary words of counts(document, term, tf), scored and ranked within each document.
SELECT document, term, term_id, tf, tf * idf AS score,
       row_number() OVER (PARTITION BY document ORDER BY round(tf * idf, 9) DESC, term)::INTEGER AS ranking
FROM counts JOIN {chosen_vocabulary} USING (term)

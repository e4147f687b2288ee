-- A full build on the merged postings.
-- uses: upsert_recrawled_postings, base_words, build_title_keywords
WITH adverts AS (SELECT * FROM upsert_recrawled_postings),
texts AS (SELECT posting_id AS id, title, description AS text FROM {cleaned_adverts}),
lexicon AS (SELECT * FROM base_words),
segmented AS {best_cuts},
counts AS (SELECT title AS document, term, count(*) AS tf FROM {placed_words} JOIN texts USING (id) GROUP BY ALL)
SELECT w.document AS title, w.term, w.score, w.ranking, k.ranking AS previous_ranking
FROM {ranked_weights} w LEFT JOIN build_title_keywords k ON k.title = w.document AND k.term = w.term
WHERE w.ranking <= 20

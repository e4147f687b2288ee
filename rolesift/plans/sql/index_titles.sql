-- uses: clean_postings
SELECT title, row_number() OVER (ORDER BY count(*) DESC, title) - 1 AS class_id, count(*) AS n_postings
FROM clean_postings GROUP BY title

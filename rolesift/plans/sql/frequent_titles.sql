-- uses: index_titles, build_title_keywords
SELECT * FROM index_titles WHERE n_postings > 100 AND title IN (SELECT title FROM build_title_keywords)

-- uses: build_title_keywords, index_titles
SELECT title, class_id, list(term ORDER BY ranking) AS keywords
FROM build_title_keywords JOIN index_titles USING (title) GROUP BY title, class_id

-- uses: clean_postings, index_titles
SELECT posting_id, class_id, title, education, description
FROM clean_postings JOIN index_titles USING (title) WHERE class_id = 8

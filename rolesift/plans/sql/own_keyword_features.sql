-- uses: clean_postings, posting_words, title_keyword_profiles
SELECT c.posting_id, c.title,
       [coalesce(list_contains(words, keywords[i]), false)::INTEGER FOR i IN generate_series(1, 20)] AS features
FROM clean_postings c JOIN title_keyword_profiles USING (title) LEFT JOIN posting_words USING (posting_id)

-- uses: word_uses, base_words
SELECT term, count(*) AS total_count, count(DISTINCT posting_id) AS n_postings, count(DISTINCT title) AS n_titles
FROM word_uses WHERE term NOT IN (SELECT word FROM base_words) GROUP BY term

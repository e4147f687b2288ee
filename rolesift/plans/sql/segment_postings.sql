-- uses: clean_postings, base_words
WITH texts AS (SELECT posting_id AS id, description AS text FROM clean_postings), lexicon AS (SELECT * FROM base_words)
SELECT id AS posting_id, tokens FROM {best_cuts}

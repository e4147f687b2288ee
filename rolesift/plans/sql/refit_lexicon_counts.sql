-- uses: clean_postings, base_words
WITH texts AS (SELECT posting_id AS id, description AS text FROM clean_postings),
first_pass AS MATERIALIZED (WITH lexicon AS (SELECT * FROM base_words) SELECT * FROM {recounted_lexicon}),
second_pass AS MATERIALIZED (WITH lexicon AS (SELECT * FROM first_pass) SELECT * FROM {recounted_lexicon}),
third_pass AS MATERIALIZED (WITH lexicon AS (SELECT * FROM second_pass) SELECT * FROM {recounted_lexicon})
SELECT word, base_words.freq AS old_freq, third_pass.freq AS new_freq FROM base_words JOIN third_pass USING (word)

-- One row per occurrence of a word in a posting.
-- uses: clean_postings, segment_postings
WITH segmented AS (SELECT posting_id AS id, tokens FROM segment_postings)
SELECT posting_id, title, place, term FROM {placed_words} JOIN clean_postings ON posting_id = id

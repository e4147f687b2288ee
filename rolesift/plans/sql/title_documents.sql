-- uses: clean_postings
WITH whole AS (
    SELECT title, string_agg(description, '' ORDER BY posting_id) AS text FROM clean_postings GROUP BY title
),
pieces AS (SELECT *, unnest(range(0, length(text), 100000)) AS skipped FROM whole)
SELECT title, (skipped // 100000 + 1)::INTEGER AS piece_no, substr(text, skipped + 1, 100000) AS piece_text FROM pieces

-- uses: word_uses
SELECT posting_id, title, list(term ORDER BY place) AS words FROM word_uses GROUP BY posting_id, title

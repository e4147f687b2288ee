-- uses: word_uses, merge_lexicons
WITH singles AS (SELECT term, count(*) AS n FROM word_uses GROUP BY term),
pairs AS (
    SELECT a.term AS left_word, b.term AS right_word, count(*) AS n_pair
    FROM word_uses a JOIN word_uses b ON b.posting_id = a.posting_id AND b.place = a.place + 1
    GROUP BY a.term, b.term
)
SELECT left_word, right_word, n_pair, n_pair * (SELECT count(*) FROM word_uses) / (l.n * r.n) AS lift
FROM pairs JOIN singles l ON l.term = left_word JOIN singles r ON r.term = right_word
WHERE n_pair >= 10 AND lift >= 20 AND left_word || right_word NOT IN (SELECT word FROM merge_lexicons)

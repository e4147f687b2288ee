-- lexicon(word, freq) with each count set to 1 plus the word's uses in texts(id, text).
SELECT word, 1 + count(token) AS freq
FROM lexicon LEFT JOIN (SELECT unnest(tokens) AS token FROM {best_cuts}) ON token = word
GROUP BY word

-- The usable words of the general lexicon, each with its highest count.
SELECT word, max(freq) AS freq FROM base_lexicon WHERE word <> '' AND freq > 0 GROUP BY word

-- uses: base_words, load_domain_lexicon
SELECT word, coalesce(d.freq, b.freq) AS freq,
       CASE WHEN d.freq IS NULL THEN 'base' WHEN b.freq IS NULL THEN 'domain' ELSE 'both' END AS origin
FROM base_words b FULL JOIN load_domain_lexicon d USING (word)

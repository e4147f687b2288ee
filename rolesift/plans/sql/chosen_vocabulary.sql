-- The vocabulary of counts(document, term, tf).
SELECT term, (row_number() OVER (ORDER BY sum(tf) DESC, term) - 1)::INTEGER AS term_id,
       sum(tf)::BIGINT AS total_count, count(*) AS doc_freq,
       ln(((SELECT count(DISTINCT document) FROM counts) + 1) / (count(*) + 1)) AS idf
FROM counts GROUP BY term HAVING count(*) >= 10 QUALIFY term_id < 400

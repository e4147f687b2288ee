-- How often each title uses each word.
-- uses: word_uses
SELECT title AS document, term, count(*) AS tf FROM word_uses GROUP BY title, term

-- uses: word_uses, frequent_titles, title_vocabulary
WITH dated AS (
    SELECT posting_id, make_timestamp(epoch_us(crawled_at)) AS utc,
           make_date(year(utc), if(month(utc) <= 6, 1, 7), 1) AS half_start
    FROM postings
),
scored AS (
    SELECT title, half_start, term, count(*) * idf AS score
    FROM word_uses JOIN dated USING (posting_id) JOIN frequent_titles USING (title) JOIN title_vocabulary USING (term)
    GROUP BY title, half_start, term, idf
),
lists AS (
    SELECT title, half_start, list(term ORDER BY round(score, 9) DESC, term)[:20] AS keywords
    FROM scored GROUP BY title, half_start
),
paired AS (SELECT *, lag(keywords) OVER (PARTITION BY title ORDER BY half_start) AS previous FROM lists)
SELECT title, half_start, keywords,
       if(previous IS NULL, NULL, list_sort([k FOR k IN keywords IF NOT list_contains(previous, k)])) AS gained,
       list_sort([k FOR k IN previous IF NOT list_contains(keywords, k)]) AS lost
FROM paired

-- uses: segment_resumes, title_vocabulary, unit_title_weights, frequent_titles
WITH scores AS (
    SELECT request_id, term, sum(idf) AS score
    FROM (SELECT request_id, unnest(tokens) AS term FROM segment_resumes) JOIN title_vocabulary USING (term)
    WHERE idf > 0 GROUP BY request_id, term
),
scaled AS (SELECT *, score / sqrt(sum(score * score) OVER (PARTITION BY request_id)) AS share FROM scores),
cosines AS (
    SELECT request_id, title, class_id, sum(share * weight) AS similarity
    FROM unit_title_weights JOIN frequent_titles USING (title) JOIN scaled USING (term) GROUP BY ALL
)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY round(similarity, 9) DESC, class_id)::INTEGER AS ranking,
       title, similarity
FROM cosines QUALIFY ranking <= 5

-- uses: title_term_weights, unit_title_weights, frequent_titles
WITH nearest AS (
    SELECT r.title, f.title AS nearest_title, sum(r.weight * f.weight) AS similarity
    FROM unit_title_weights f JOIN frequent_titles USING (title) JOIN unit_title_weights r USING (term)
    GROUP BY r.title, f.title, class_id
    QUALIFY row_number() OVER (PARTITION BY r.title ORDER BY round(similarity, 9) DESC, class_id) = 1
)
SELECT * FROM (SELECT title FROM title_term_weights EXCEPT SELECT title FROM frequent_titles)
LEFT JOIN nearest USING (title)

-- uses: build_title_keywords, frequent_titles, title_keyword_profiles
WITH RECURSIVE
shared AS (
    SELECT f.title AS a, k.title AS b
    FROM build_title_keywords f JOIN frequent_titles USING (title) JOIN build_title_keywords k USING (term)
    GROUP BY f.title, k.title HAVING count(*) >= 10
),
links AS (SELECT a, b FROM shared UNION SELECT b, a FROM shared),
reached(title, source, class_id) AS (
    SELECT title, title, class_id FROM frequent_titles
    UNION
    SELECT b, source, class_id FROM reached JOIN links ON a = title
),
named AS (
    SELECT title, coalesce(arg_min(source, reached.class_id), title) AS family_title
    FROM title_keyword_profiles LEFT JOIN reached USING (title) GROUP BY title
)
SELECT *, count(*) OVER (PARTITION BY family_title) AS family_size FROM named

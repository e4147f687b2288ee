WITH tokens AS (
    SELECT lang || ':' || source AS document,
           unnest(regexp_extract_all(translate(substr(text, 2), '"''', ''), '[\p{L}\p{N}]+')) AS term
    FROM documents WHERE text <> '' AND lang <> '' AND source <> ''
),
counts AS (SELECT document, term, count(*) AS tf FROM tokens WHERE NOT regexp_matches(term, '[0-9]') GROUP BY ALL)
SELECT document AS class_name, term, score, ranking FROM {ranked_weights} WHERE ranking <= 20

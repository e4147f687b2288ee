-- The tokens of segmented(id, tokens) that are words, with their places.
SELECT * FROM (SELECT id, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS term FROM segmented)
WHERE term <> ' ' AND NOT regexp_matches(term, '[0-9!"#$%&''()*+,\-./:;<>?@\[\\\]^_{|}“”、。【】！（），．：；]')

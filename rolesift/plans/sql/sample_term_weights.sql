WITH counts AS (
    SELECT sample_id AS document, term, count(*) AS tf
    FROM (SELECT sample_id, unnest(tokens) AS term FROM role_samples) WHERE term <> '' GROUP BY sample_id, term
)
SELECT document AS sample_id, term, tf, score FROM {ranked_weights}

-- The most likely tokens of each row of texts(id, text) under lexicon(word, freq).
-- A text is divided into stretches that no word leaves. Going backwards through a stretch, each unit
-- learns the best score and the best cut from itself and from every later unit to the stretch's end.
WITH RECURSIVE
units AS (
    SELECT id, unnest(pieces) AS unit, generate_subscripts(pieces, 1) AS place
    FROM (SELECT id, regexp_extract_all(text, '(?s)[A-Za-z0-9]+|.') AS pieces FROM texts)
),
beginnings AS (SELECT DISTINCT left(word, unnest(generate_series(1, length(word)))) AS token FROM lexicon),
spans(id, place, size, token) AS (
    SELECT id, place, 1, unit FROM units
    UNION ALL
    SELECT s.id, s.place, s.size + 1, s.token || u.unit
    FROM spans s JOIN units u ON u.id = s.id AND u.place = s.place + s.size
    WHERE s.token || u.unit IN (SELECT token FROM beginnings)
),
choices AS (
    SELECT id, place, place + max(size) AS reach,
           list({'size': size, 'token': token,
                 'weight': ln(coalesce(freq, 1) / (SELECT coalesce(sum(freq), 1) FROM lexicon))}) AS options
    FROM spans LEFT JOIN lexicon ON word = token
    WHERE size = 1 OR freq IS NOT NULL
    GROUP BY id, place
),
marked AS (SELECT *, max(reach) OVER (PARTITION BY id ORDER BY place) = place + 1 AS closes FROM choices),
backwards(id, place, scores, cuts) AS (
    SELECT id, place, [options[1].weight, 0.0], [[options[1].token], []] FROM marked WHERE closes
    UNION ALL
    SELECT id, place, list_prepend(top, scores), [list_prepend(winner.token, cuts[winner.size])] || cuts
    FROM (
        SELECT m.id, m.place, scores, cuts,
               list_max([o.weight + scores[o.size] FOR o IN options]) AS top,
               list_max([o FOR o IN options IF o.weight + scores[o.size] >= top - 1e-9]) AS winner
        FROM backwards b JOIN marked m ON m.id = b.id AND m.place = b.place - 1
        WHERE NOT m.closes
    )
),
whole_stretches AS (
    SELECT id, min(place) AS place, arg_min(cuts[1], place) AS tokens FROM backwards GROUP BY id, place + len(scores)
),
cut AS (SELECT id, flatten(list(tokens ORDER BY place)) AS tokens FROM whole_stretches GROUP BY id)
SELECT id, coalesce(tokens, []) AS tokens FROM texts LEFT JOIN cut USING (id)

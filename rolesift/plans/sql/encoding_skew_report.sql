-- uses: own_keyword_features, frequent_titles, build_title_keywords, word_uses
WITH own AS (SELECT title, count(*) AS n, sum(list_sum(features)) AS hits FROM own_keyword_features GROUP BY title),
foreign_hits AS (
    SELECT k.title, count(*) AS hits
    FROM build_title_keywords k JOIN frequent_titles USING (title)
    JOIN (SELECT DISTINCT posting_id, title, term FROM word_uses) u ON u.term = k.term AND u.title <> k.title
    GROUP BY k.title
),
totals AS (SELECT *, sum(n) OVER () - n AS other_n, sum(hits) OVER () - hits AS other_hits FROM own)
SELECT title AS target, other_n::BIGINT AS n_negatives, t.hits / n AS positive_hits,
       other_hits / nullif(other_n, 0) AS negative_own_hits,
       coalesce(f.hits, 0) / nullif(other_n, 0) AS negative_target_hits
FROM totals t JOIN frequent_titles USING (title) LEFT JOIN foreign_hits f USING (title)

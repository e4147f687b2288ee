-- uses: word_uses, term_buckets
SELECT bucket_no, list(term ORDER BY n DESC, term) AS terms, sum(n)::BIGINT AS total_count, max(n) / sum(n) AS top_share
FROM (SELECT term, count(*) AS n FROM word_uses GROUP BY term) JOIN term_buckets USING (term) GROUP BY bucket_no

-- uses: title_counts, term_buckets
SELECT document AS title, bucket_no, sum(tf)::BIGINT AS tf,
       sum(tf) * ln(((SELECT count(DISTINCT document) FROM title_counts) + 1)
                    / (count(*) OVER (PARTITION BY bucket_no) + 1)) AS score
FROM title_counts JOIN term_buckets USING (term) GROUP BY document, bucket_no

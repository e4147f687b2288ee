-- uses: sample_margins
SELECT role_name,
       count(*) FILTER (margin > 0 AND positive) AS true_pos,
       count(*) FILTER (margin > 0 AND NOT positive) AS false_pos,
       count(*) FILTER (margin <= 0 AND positive) AS false_neg,
       count(*) FILTER (margin <= 0 AND NOT positive) AS true_neg,
       false_pos + false_neg AS n_wrong, count(margin) AS n_total
FROM role_models LEFT JOIN sample_margins USING (role_name) GROUP BY role_name

-- uses: resume_role_scores
WITH accepted AS (SELECT request_id, role_name FROM resume_role_scores WHERE prediction = 1),
counted AS (
    SELECT a.role_name AS role_a, b.role_name AS role_b,
           (SELECT count(*) FROM accepted x WHERE x.role_name = a.role_name) AS n_a,
           (SELECT count(*) FROM accepted y WHERE y.role_name = b.role_name) AS n_b,
           (SELECT count(*) FROM accepted x JOIN accepted y USING (request_id)
            WHERE x.role_name = a.role_name AND y.role_name = b.role_name) AS n_both
    FROM role_models a JOIN role_models b USING (model_kind)
    WHERE model_kind = 'bank' AND a.role_name < b.role_name
)
SELECT *, n_both / nullif(n_a + n_b - n_both, 0) AS jaccard FROM counted

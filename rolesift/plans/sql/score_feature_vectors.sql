WITH paired AS (
    SELECT *, unnest((SELECT list(role_name) FROM role_models WHERE model_kind = 'screen')) AS role_name
    FROM feature_vectors
)
SELECT vector_id, role_name,
       coalesce(len(features) = len(coefficients) AND len([x FOR x IN features IF isfinite(x)]) = len(features), false)
           AS is_valid,
       if(is_valid, intercept + coalesce(list_sum([x * coefficients[i] FOR x, i IN features]), 0), NULL) AS margin,
       1 / (1 + exp(-margin)) AS probability, (margin > 0)::INTEGER AS prediction
FROM paired JOIN role_models USING (role_name)

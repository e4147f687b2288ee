-- The margin of each row of segmented(id, tokens) under each deployed model.
-- uses: role_model_slots
SELECT id, role_name, model_kind, role_order, intercept + coalesce(gain, 0) AS margin
FROM (SELECT id, unnest((SELECT list(role_name) FROM role_models)) AS role_name FROM segmented)
JOIN role_models USING (role_name)
LEFT JOIN (
    SELECT id, role_name, sum(coefficient) AS gain
    FROM (SELECT DISTINCT id, unnest(tokens) AS keyword FROM segmented) JOIN role_model_slots USING (keyword)
    GROUP BY id, role_name
) USING (id, role_name)

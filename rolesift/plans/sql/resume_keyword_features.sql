-- uses: segment_resumes
WITH paired AS (
    SELECT *, unnest((SELECT list(role_name) FROM role_models WHERE model_kind = 'screen')) AS role_name
    FROM segment_resumes
),
models AS (SELECT *, string_split(translate(keyword_list, ''' ', ''), ',') AS keywords FROM role_models)
SELECT request_id, role_name,
       [coalesce(list_contains(tokens, keywords[i]), false)::DOUBLE FOR i IN generate_series(1, len(coefficients))]
           AS features
FROM paired JOIN models USING (role_name)

WITH pieces AS (SELECT *, string_split(translate(keyword_list, ''' ', ''), ',') AS keywords FROM role_models),
slots AS (SELECT *, generate_subscripts(keywords, 1)::INTEGER AS slot_no, unnest(keywords) AS keyword FROM pieces)
SELECT role_name, slot_no, keyword, coalesce(coefficients[slot_no], 0) AS coefficient FROM slots WHERE keyword <> ''

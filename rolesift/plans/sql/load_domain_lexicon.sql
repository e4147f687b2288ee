WITH lines AS (SELECT regexp_extract_all(line_text, '[^ \t\r\n]+') AS fields FROM domain_dict_lines)
SELECT fields[1] AS word, max(try_cast(fields[2] AS BIGINT)) AS freq, count(*) AS n_lines
FROM lines
WHERE len(fields) = 2 AND regexp_full_match(fields[2], '[0-9]{1,12}') AND try_cast(fields[2] AS BIGINT) > 0
GROUP BY word

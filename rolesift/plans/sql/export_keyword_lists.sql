-- uses: title_keyword_profiles
SELECT class_id,
       class_id || e'\t' || array_to_string(
           ['''' || replace(replace(replace(k, e'\t', '\t'), e'\n', '\n'), e'\r', '\r') || '''' FOR k IN keywords], ', '
       ) AS line_text
FROM title_keyword_profiles

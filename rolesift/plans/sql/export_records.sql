-- The fields of every record after the header of each export file.
WITH lines AS (
    SELECT file_id, file_name, ends_with(file_name, '.csv') AS is_csv,
           unnest(regexp_extract_all(
               replace(file_text, e'\r\n', e'\n'), if(is_csv, '(?:[^"\n]|"[^"]*")+', '[^\r\n]+')
           )[2:]) AS line
    FROM posting_files WHERE ends_with(file_name, '.csv') OR ends_with(file_name, '.tsv')
)
SELECT file_id, is_csv,
       if(is_csv,
          [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
           FOR f IN regexp_extract_all(line || ',', '((?:[^",]|"[^"]*")*),', 1)],
          string_split(line, e'\t')) AS fields,
       if(len(fields) <> 4, 'malformed', if(list_contains(fields, ''), 'incomplete', 'accepted')) AS status
FROM lines

-- uses: export_records
SELECT file_id, file_name, count(status) AS n_records,
       count(*) FILTER (status = 'malformed') AS n_malformed,
       count(*) FILTER (status = 'incomplete') AS n_incomplete,
       count(*) FILTER (status = 'accepted') AS n_accepted,
       count(*) FILTER (status = 'accepted' AND contains(array_to_string(fields, ''), e'\n')) AS n_multiline
FROM posting_files LEFT JOIN export_records USING (file_id)
WHERE ends_with(file_name, '.csv') OR ends_with(file_name, '.tsv')
GROUP BY file_id, file_name

-- uses: export_records
SELECT file_id, fields[1] AS row_label, fields[2] AS title, fields[3] AS education,
       translate(substr(fields[4], 2), '"''', '') AS description
FROM export_records WHERE is_csv AND status = 'accepted'

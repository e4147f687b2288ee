-- uses: export_records
SELECT fields[1] AS row_label, fields[2] AS title, fields[3] AS education, fields[4] AS description
FROM export_records WHERE is_csv AND status = 'accepted'

WITH keys(key_name, key_value) AS (
    SELECT 'resumes.request_id', request_id::VARCHAR FROM resumes
    UNION ALL SELECT 'posting_recrawls.posting_id', posting_id::VARCHAR FROM posting_recrawls
    UNION ALL SELECT 'posting_files.file_name', file_name FROM posting_files
    UNION ALL SELECT 'base_lexicon.word', word FROM base_lexicon
)
SELECT key_name, key_value, count(*) AS n_rows FROM keys GROUP BY key_name, key_value HAVING count(*) > 1

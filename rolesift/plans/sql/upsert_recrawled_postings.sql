WITH versions AS (
    SELECT *, false AS withdrawn, 'kept' AS origin FROM postings
    UNION ALL BY NAME
    SELECT *, if(posting_id IN (SELECT posting_id FROM postings), 'updated', 'inserted') AS origin FROM posting_recrawls
)
SELECT posting_id, title, education, description, city, crawled_at, origin FROM versions
QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY crawled_at DESC, recrawl_id DESC NULLS LAST) = 1
    AND NOT withdrawn

-- The complete rows of adverts, without the crawler's list marks.
SELECT posting_id, title, education, translate(substr(description, 2), '"''', '') AS description
FROM adverts
WHERE title <> '' AND education <> '' AND description <> '' AND city <> '' AND crawled_at IS NOT NULL

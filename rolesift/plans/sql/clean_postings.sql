WITH adverts AS (SELECT * FROM postings)
SELECT * FROM {cleaned_adverts}

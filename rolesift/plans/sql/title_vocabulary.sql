-- uses: title_counts
WITH counts AS (SELECT * FROM title_counts)
SELECT * FROM {chosen_vocabulary}

-- uses: sample_margins
WITH samples AS (SELECT role_name, round(margin, 6) AS cutoff, positive::INTEGER AS hit FROM sample_margins)
SELECT DISTINCT role_name, cutoff, count(*) OVER accepted AS n_accepted,
       sum(hit) OVER accepted / count(*) OVER accepted AS precision_rate,
       sum(hit) OVER accepted / nullif(sum(hit) OVER everyone, 0) AS recall_rate,
       sum(1 - hit) OVER accepted / nullif(sum(1 - hit) OVER everyone, 0) AS false_alarm_rate
FROM samples
WINDOW everyone AS (PARTITION BY role_name), accepted AS (PARTITION BY role_name ORDER BY cutoff DESC)

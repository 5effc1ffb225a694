-- Uses: contributions
SELECT subject_id, local_date, sum(sleep_seconds) / 3600 AS sleep_hours
FROM contributions
WHERE kind = 'sleep'
GROUP BY ALL

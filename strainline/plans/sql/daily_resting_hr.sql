-- Uses: contributions
SELECT subject_id, local_date, avg(resting_hr) AS resting_hr
FROM contributions
WHERE kind = 'resting_hr'
GROUP BY ALL

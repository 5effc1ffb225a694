-- Uses: contributions
SELECT subject_id, local_date, avg(hrv) AS hrv
FROM contributions
WHERE kind = 'hrv'
GROUP BY ALL

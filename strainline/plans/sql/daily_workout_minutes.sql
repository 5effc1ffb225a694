-- Uses: contributions
SELECT subject_id, local_date, sum(workout_minutes) AS workout_minutes
FROM contributions
WHERE kind = 'exercise'
GROUP BY ALL

-- Uses: contributions
SELECT
    subject_id,
    local_date,
    avg(resting_hr) AS resting_hr,
    avg(hrv) AS hrv,
    sum(sleep_seconds) / 3600 AS sleep_hours,
    sum(workout_minutes) AS workout_minutes
FROM contributions
GROUP BY ALL

-- Uses: finite_days, high_risk_episodes
WITH usual AS (
    SELECT subject_id, avg(COLUMNS(* EXCLUDE (subject_id, local_date)))
    FROM finite_days
    GROUP BY ALL
)
SELECT
    CAST(local_date - first_date AS INT) AS day_offset,
    count(*) AS day_count,
    avg(days.resting_hr - usual.resting_hr) AS resting_hr_deviation,
    avg(days.hrv - usual.hrv) AS hrv_deviation,
    avg(days.sleep_hours - usual.sleep_hours) AS sleep_hours_deviation,
    avg(days.workout_minutes - usual.workout_minutes) AS workout_minutes_deviation
FROM high_risk_episodes
JOIN finite_days AS days USING (subject_id)
JOIN usual USING (subject_id)
WHERE abs(day_offset) <= 7
GROUP BY ALL

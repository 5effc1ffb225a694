-- Uses: finite_days
WITH calendar AS (
    SELECT
        subject_id,
        CAST(unnest(generate_series(min(local_date), max(local_date), INTERVAL 1 DAY)) AS DATE)
            AS local_date
    FROM daily_history
    GROUP BY subject_id
)
SELECT
    subject_id, local_date, days.subject_id IS NOT NULL AS observed,
    resting_hr, hrv, sleep_hours, workout_minutes
FROM calendar
LEFT JOIN finite_days AS days USING (subject_id, local_date)

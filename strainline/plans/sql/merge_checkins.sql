-- Uses: finite_days, finite_checkins
SELECT
    subject_id, local_date, checkin_id, resting_hr, hrv, sleep_hours, workout_minutes,
    fatigue, soreness, readiness, bjj, lifting, intensity
FROM finite_days
JOIN finite_checkins USING (subject_id, local_date)

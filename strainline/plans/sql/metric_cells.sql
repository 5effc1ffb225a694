-- Four rows per stored day, one for each metric, null values included.
-- Uses: finite_days
SELECT
    subject_id,
    local_date,
    unnest(['resting_hr', 'hrv', 'sleep_hours', 'workout_minutes']) AS metric,
    unnest([resting_hr, hrv, sleep_hours, workout_minutes]) AS metric_value
FROM finite_days

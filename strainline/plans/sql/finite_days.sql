-- The stored days, with NaN and infinities as null.
SELECT
    subject_id,
    local_date,
    if(isfinite(resting_hr), resting_hr, NULL) AS resting_hr,
    if(isfinite(hrv), hrv, NULL) AS hrv,
    if(isfinite(sleep_hours), sleep_hours, NULL) AS sleep_hours,
    if(isfinite(workout_minutes), workout_minutes, NULL) AS workout_minutes
FROM daily_history

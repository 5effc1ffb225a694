-- Uses: finite_days, resting_hr_baseline, hrv_baseline, training_load
SELECT
    subject_id,
    local_date,
    if(sleep_hours < 6 - 1e-9, 2, 0)
        + if(resting_hr_diff_from_7d_mean > 5 + 1e-9, 1, 0)
        + if(hrv_diff_from_7d_mean < -5 - 1e-9, 1, 0)
        + if(workout_load_3d_sum > 120 + 1e-9, 2, 0) AS risk_score,
    CASE WHEN risk_score <= 2 THEN 'low' WHEN risk_score <= 5 THEN 'medium' ELSE 'high' END
        AS risk_level
FROM finite_days
JOIN resting_hr_baseline USING (subject_id, local_date)
JOIN hrv_baseline USING (subject_id, local_date)
JOIN training_load USING (subject_id, local_date)

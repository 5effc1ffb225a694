-- The combined rows with a flag for each standard rule, and the score and level that these earn.
-- Uses: combined_dataset
SELECT
    *,
    (sleep_hours < 6 - 1e-9) IS TRUE AS short_sleep,
    (fatigue >= 8 - 1e-9) IS TRUE AS high_fatigue,
    (soreness >= 8 - 1e-9) IS TRUE AS high_soreness,
    (resting_hr_diff_from_7d_mean > 5 + 1e-9) IS TRUE AS raised_resting_hr,
    (hrv_diff_from_7d_mean < -5 - 1e-9) IS TRUE AS suppressed_hrv,
    (workout_load_3d_sum > 120 + 1e-9) IS TRUE AS high_load,
    if(short_sleep, 2, 0) + if(high_fatigue, 2, 0) + if(high_soreness, 2, 0)
        + if(raised_resting_hr, 1, 0) + if(suppressed_hrv, 1, 0) + if(high_load, 2, 0)
        AS risk_score,
    CASE WHEN risk_score <= 2 THEN 'low' WHEN risk_score <= 5 THEN 'medium' ELSE 'high' END
        AS risk_level
FROM combined_dataset

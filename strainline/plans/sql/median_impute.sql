-- Uses: examples
WITH training AS (SELECT * FROM examples WHERE split_name = 'train')
SELECT
    subject_id,
    checkin_id,
    split_name,
    coalesce(sleep_hours, (SELECT median(sleep_hours) FROM training)) AS sleep_hours,
    coalesce(hrv_diff_from_7d_mean, (SELECT median(hrv_diff_from_7d_mean) FROM training))
        AS hrv_diff_from_7d_mean,
    coalesce(
        resting_hr_diff_from_7d_mean, (SELECT median(resting_hr_diff_from_7d_mean) FROM training)
    ) AS resting_hr_diff_from_7d_mean,
    coalesce(workout_load_7d_sum, (SELECT median(workout_load_7d_sum) FROM training))
        AS workout_load_7d_sum,
    coalesce(fatigue, (SELECT median(fatigue) FROM training)) AS fatigue,
    coalesce(soreness, (SELECT median(soreness) FROM training)) AS soreness,
    CAST(6 - list_count([
        sleep_hours, hrv_diff_from_7d_mean, resting_hr_diff_from_7d_mean, workout_load_7d_sum,
        fatigue, soreness
    ]) AS INT) AS filled_count,
    risk_level
FROM examples

-- Uses: finite_days
SELECT
    subject_id,
    local_date,
    if(count(resting_hr) OVER seven >= 3, avg(resting_hr) OVER seven, NULL) AS resting_hr_7d_mean,
    resting_hr - resting_hr_7d_mean AS resting_hr_diff_from_7d_mean,
    if(count(hrv) OVER seven >= 3, avg(hrv) OVER seven, NULL) AS hrv_7d_mean,
    hrv - hrv_7d_mean AS hrv_diff_from_7d_mean,
    avg(sleep_hours) OVER three AS sleep_3d_avg,
    sum(workout_minutes) OVER three AS workout_load_3d_sum,
    sum(workout_minutes) OVER seven AS workout_load_7d_sum,
    (workout_load_3d_sum / 3) / nullif(workout_load_7d_sum / 7, 0) AS load_ratio,
    CAST(count(*) OVER seven AS INT) AS days_in_window
FROM finite_days
WINDOW
    three AS (PARTITION BY subject_id ORDER BY local_date RANGE INTERVAL 2 DAY PRECEDING),
    seven AS (PARTITION BY subject_id ORDER BY local_date RANGE INTERVAL 6 DAY PRECEDING)

-- Uses: merge_checkins
SELECT
    *,
    if(count(resting_hr) OVER seven >= 3, avg(resting_hr) OVER seven, NULL) AS resting_hr_7d_mean,
    resting_hr - resting_hr_7d_mean AS resting_hr_diff_from_7d_mean,
    if(count(hrv) OVER seven >= 3, avg(hrv) OVER seven, NULL) AS hrv_7d_mean,
    hrv - hrv_7d_mean AS hrv_diff_from_7d_mean,
    avg(sleep_hours) OVER three AS sleep_3d_avg,
    sum(workout_minutes) OVER three AS workout_load_3d_sum,
    sum(workout_minutes) OVER seven AS workout_load_7d_sum
FROM merge_checkins
WINDOW
    three AS (PARTITION BY subject_id ORDER BY local_date, checkin_id ROWS 2 PRECEDING),
    seven AS (PARTITION BY subject_id ORDER BY local_date, checkin_id ROWS 6 PRECEDING)

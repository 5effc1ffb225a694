-- Uses: finite_days
SELECT
    subject_id,
    local_date,
    resting_hr,
    if(count(resting_hr) OVER seven >= 3, avg(resting_hr) OVER seven, NULL) AS resting_hr_7d_mean,
    resting_hr - resting_hr_7d_mean AS resting_hr_diff_from_7d_mean
FROM finite_days
WINDOW seven AS (PARTITION BY subject_id ORDER BY local_date ROWS 6 PRECEDING)

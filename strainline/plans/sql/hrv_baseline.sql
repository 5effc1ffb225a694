-- Uses: finite_days
SELECT
    subject_id,
    local_date,
    hrv,
    if(count(hrv) OVER seven >= 3, avg(hrv) OVER seven, NULL) AS hrv_7d_mean,
    hrv - hrv_7d_mean AS hrv_diff_from_7d_mean
FROM finite_days
WINDOW seven AS (PARTITION BY subject_id ORDER BY local_date ROWS 6 PRECEDING)

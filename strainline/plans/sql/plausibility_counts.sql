-- Uses: finite_days
SELECT
    subject_id,
    count(*) FILTER (resting_hr < 30 - 1e-9) AS hr_below_30,
    count(*) FILTER (resting_hr > 120 + 1e-9) AS hr_above_120,
    count(*) FILTER (sleep_hours < 1 - 1e-9) AS sleep_below_1,
    count(*) FILTER (sleep_hours > 16 + 1e-9) AS sleep_above_16
FROM finite_days
GROUP BY subject_id

-- Uses: daily_metrics
WITH records AS (
    SELECT subject_id, count(*) AS record_count, count(DISTINCT record_type) AS type_count
    FROM wearable_records
    GROUP BY ALL
)
SELECT
    subject_id,
    record_count,
    type_count,
    count(local_date) AS day_count,
    min(local_date) AS first_date,
    max(local_date) AS last_date,
    coalesce(last_date - first_date + 1 - day_count, 0) AS missing_day_count,
    day_count - count(resting_hr) AS resting_hr_nulls,
    day_count - count(hrv) AS hrv_nulls,
    day_count - count(sleep_hours) AS sleep_hours_nulls,
    day_count - count(workout_minutes) AS workout_minutes_nulls,
    count(*) FILTER (resting_hr < 30 - 1e-9) AS hr_below_30,
    count(*) FILTER (resting_hr > 120 + 1e-9) AS hr_above_120,
    count(*) FILTER (sleep_hours < 1 - 1e-9) AS sleep_below_1,
    count(*) FILTER (sleep_hours > 16 + 1e-9) AS sleep_above_16
FROM records
LEFT JOIN daily_metrics USING (subject_id)
GROUP BY subject_id, record_count, type_count

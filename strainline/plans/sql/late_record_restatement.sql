-- Uses: contributions
WITH marked AS (
    SELECT *, CAST(make_timestamp(epoch_us(received_at)) AS DATE) - local_date > 2 AS late
    FROM contributions
)
SELECT
    subject_id,
    local_date,
    count(*) FILTER (NOT late) AS on_time_records,
    count(*) FILTER (late) AS late_records,
    avg(resting_hr) FILTER (NOT late) AS early_resting_hr,
    avg(hrv) FILTER (NOT late) AS early_hrv,
    sum(sleep_seconds) FILTER (NOT late) / 3600 AS early_sleep_hours,
    sum(workout_minutes) FILTER (NOT late) AS early_workout_minutes,
    avg(resting_hr) AS resting_hr,
    avg(hrv) AS hrv,
    sum(sleep_seconds) / 3600 AS sleep_hours,
    sum(workout_minutes) AS workout_minutes
FROM marked
GROUP BY ALL
HAVING late_records > 0

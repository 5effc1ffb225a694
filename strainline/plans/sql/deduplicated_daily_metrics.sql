-- Uses: contributions
WITH marked AS (
    SELECT *, row_number() OVER (
        PARTITION BY subject_id, record_type, value_text, unit, start_date, end_date
    ) = 1 AS kept
    FROM contributions
)
SELECT
    subject_id,
    local_date,
    avg(resting_hr) FILTER (kept) AS resting_hr,
    avg(hrv) FILTER (kept) AS hrv,
    sum(sleep_seconds) FILTER (kept) / 3600 AS sleep_hours,
    sum(workout_minutes) FILTER (kept) AS workout_minutes,
    count(*) FILTER (NOT kept) AS dropped_records,
    coalesce(sum(sleep_seconds) FILTER (NOT kept), 0) / 3600 AS dropped_sleep_hours,
    coalesce(sum(workout_minutes) FILTER (NOT kept), 0) AS dropped_workout_minutes
FROM marked
GROUP BY ALL

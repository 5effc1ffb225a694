-- Uses: finite_days
SELECT
    subject_id,
    local_date,
    workout_minutes,
    sum(workout_minutes) OVER (history ROWS 2 PRECEDING) AS workout_load_3d_sum,
    sum(workout_minutes) OVER (history ROWS 6 PRECEDING) AS workout_load_7d_sum
FROM finite_days
WINDOW history AS (PARTITION BY subject_id ORDER BY local_date)

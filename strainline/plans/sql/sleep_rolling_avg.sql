-- Uses: finite_days
SELECT
    subject_id,
    local_date,
    sleep_hours,
    avg(sleep_hours) OVER (history ROWS 2 PRECEDING) AS sleep_3d_avg,
    avg(sleep_hours) OVER (history ROWS 6 PRECEDING) AS sleep_7d_avg,
    avg(sleep_hours) OVER (history ROWS 13 PRECEDING) AS sleep_14d_avg,
    avg(sleep_hours) OVER (history ROWS 27 PRECEDING) AS sleep_28d_avg
FROM finite_days
WINDOW history AS (PARTITION BY subject_id ORDER BY local_date)

-- Uses: sleep_intervals
WITH paused AS (
    SELECT
        *,
        row_number() OVER earlier AS place,
        epoch(start_time) - epoch(max(end_time) OVER earlier) AS pause
    FROM sleep_intervals
    WINDOW earlier AS (
        PARTITION BY subject_id ORDER BY start_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), numbered AS (
    SELECT
        *, count(*) FILTER (pause > 3600) OVER (PARTITION BY subject_id ORDER BY place) AS sleep_no
    FROM paused
)
SELECT
    subject_id,
    min(start_time) AS sleep_start,
    max(end_time) AS sleep_end,
    max(local_date) AS wake_date,
    count(*) AS segment_count,
    sum(sleep_hours) AS summed_hours,
    sum(if(stage LIKE '%Deep', sleep_hours, 0)) AS deep_hours,
    sum(if(stage LIKE '%REM', sleep_hours, 0)) AS rem_hours,
    (epoch(sleep_end) - epoch(sleep_start) - sum(if(pause BETWEEN 1 AND 3600, pause, 0))) / 3600
        AS asleep_hours,
    count(*) FILTER (pause BETWEEN 1 AND 3600) AS awakenings
FROM numbered
GROUP BY subject_id, sleep_no

-- Uses: contributions, sleep_intervals
WITH readings AS (
    SELECT subject_id, local_date, hrv, EXISTS (
        SELECT 1 FROM sleep_intervals s
        WHERE s.subject_id = c.subject_id
          AND s.start_time <= c.start_time
          AND s.end_time > c.start_time
    ) AS asleep
    FROM contributions c
    WHERE hrv IS NOT NULL
)
SELECT
    subject_id,
    local_date,
    count(*) FILTER (asleep) AS asleep_readings,
    avg(hrv) FILTER (asleep) AS asleep_hrv,
    count(*) FILTER (NOT asleep) AS awake_readings,
    avg(hrv) FILTER (NOT asleep) AS awake_hrv
FROM readings
GROUP BY ALL

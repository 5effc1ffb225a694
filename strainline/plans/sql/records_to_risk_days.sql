-- Uses: daily_metrics, finite_checkins
SELECT
    subject_id, local_date, checkin_id, resting_hr, hrv, sleep_hours, workout_minutes,
    fatigue, soreness,
    if(sleep_hours < 6 - 1e-9, 2, 0)
        + if(fatigue >= 8 - 1e-9, 2, 0)
        + if(soreness >= 8 - 1e-9, 2, 0)
        + if(count(resting_hr) OVER seven >= 3
             AND resting_hr - avg(resting_hr) OVER seven > 5 + 1e-9, 1, 0)
        + if(count(hrv) OVER seven >= 3 AND hrv - avg(hrv) OVER seven < -5 - 1e-9, 1, 0)
        + if(sum(workout_minutes) OVER three > 120 + 1e-9, 2, 0) AS risk_score,
    CASE WHEN risk_score <= 2 THEN 'low' WHEN risk_score <= 5 THEN 'medium' ELSE 'high' END
        AS risk_level
FROM daily_metrics
JOIN finite_checkins USING (subject_id, local_date)
WINDOW
    three AS (PARTITION BY subject_id ORDER BY local_date, checkin_id ROWS 2 PRECEDING),
    seven AS (PARTITION BY subject_id ORDER BY local_date, checkin_id ROWS 6 PRECEDING)

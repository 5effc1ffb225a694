-- Uses: finite_days, finite_checkins, training_dataset
WITH at_cutoff AS (
    SELECT
        checkin_id,
        if(sleep_hours < 6 - 1e-9, 2, 0)
            + if(fatigue >= 8 - 1e-9, 2, 0)
            + if(soreness >= 8 - 1e-9, 2, 0)
            + if(count(resting_hr) OVER seven >= 3
                 AND resting_hr - avg(resting_hr) OVER seven > 5 + 1e-9, 1, 0)
            + if(count(hrv) OVER seven >= 3 AND hrv - avg(hrv) OVER seven < -5 - 1e-9, 1, 0)
            + if(sum(workout_minutes) OVER three > 120 + 1e-9, 2, 0) AS old_risk_score
    FROM finite_days
    JOIN finite_checkins USING (subject_id, local_date)
    WHERE epoch_us(entered_at) < epoch_us(TIMESTAMP '2024-02-01')
    WINDOW
        three AS (PARTITION BY subject_id ORDER BY local_date, checkin_id ROWS 2 PRECEDING),
        seven AS (PARTITION BY subject_id ORDER BY local_date, checkin_id ROWS 6 PRECEDING)
)
SELECT
    subject_id, local_date, checkin_id, risk_score, risk_level, old_risk_score,
    CASE
        WHEN old_risk_score IS NULL THEN 'inserted'
        WHEN old_risk_score <> risk_score THEN 'rescored'
        ELSE 'kept'
    END AS merge_action
FROM training_dataset
LEFT JOIN at_cutoff USING (checkin_id)

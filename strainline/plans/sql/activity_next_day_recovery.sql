-- Uses: finite_days, checkin_corrections_upsert
SELECT
    today.subject_id,
    ['rest', 'bjj', 'lifting', 'both'][1 + today.bjj + 2 * today.lifting] AS activity,
    count(*) AS day_count,
    avg(today.intensity) AS mean_intensity,
    avg(tomorrow.soreness) AS next_soreness,
    avg(tomorrow.fatigue) AS next_fatigue,
    avg(next_day.resting_hr - same_day.resting_hr) AS resting_hr_change,
    avg(next_day.hrv - same_day.hrv) AS hrv_change
FROM checkin_corrections_upsert today
LEFT JOIN checkin_corrections_upsert tomorrow
    ON tomorrow.subject_id = today.subject_id AND tomorrow.local_date = today.local_date + 1
LEFT JOIN finite_days same_day
    ON same_day.subject_id = today.subject_id AND same_day.local_date = today.local_date
LEFT JOIN finite_days next_day
    ON next_day.subject_id = today.subject_id AND next_day.local_date = today.local_date + 1
WHERE today.bjj IN (0, 1) AND today.lifting IN (0, 1)
GROUP BY ALL

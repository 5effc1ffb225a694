-- Uses: contributions
SELECT
    subject_id, value_text AS stage, start_time, end_time, local_date,
    sleep_seconds / 3600 AS sleep_hours
FROM contributions
WHERE kind = 'sleep'

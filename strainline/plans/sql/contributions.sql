-- The records that count for a day, each with its amount under the metric that it feeds.
-- Uses: parsed_records
SELECT
    *,
    if(kind = 'sleep', end_day, start_day) AS local_date,
    if(kind = 'resting_hr', reading, NULL) AS resting_hr,
    if(kind = 'hrv', reading, NULL) AS hrv,
    if(kind = 'sleep', epoch(end_time) - epoch(start_time), NULL) AS sleep_seconds,
    if(kind = 'exercise', coalesce(reading, 0), NULL) AS workout_minutes
FROM parsed_records
WHERE (kind = 'sleep' AND is_asleep AND end_time > start_time)
   OR (kind <> 'sleep' AND start_time IS NOT NULL)

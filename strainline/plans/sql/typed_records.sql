-- Uses: parsed_records
SELECT subject_id, record_type, reading, unit, start_time, end_date, start_day AS local_date
FROM parsed_records
WHERE kind <> 'sleep'

-- Uses: parsed_records
SELECT subject_id, record_type, value_text, unit, start_date, end_date, received_at
FROM parsed_records
WHERE kind = 'sleep' AND is_asleep

SELECT DISTINCT subject_id, record_type, value_text, unit, start_date, end_date
FROM wearable_records

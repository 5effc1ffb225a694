SELECT
    subject_id,
    CAST(row_number() OVER (
        PARTITION BY subject_id
        ORDER BY received_at, start_date, record_type, end_date, value_text, unit
    ) AS INT) AS row_no,
    record_type, value_text, unit, start_date, end_date, received_at
FROM wearable_records
QUALIFY row_no <= 3

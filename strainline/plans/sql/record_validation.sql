-- Uses: parsed_records
SELECT
    subject_id,
    CASE
        WHEN record_type IS NULL THEN 'no_type'
        WHEN kind IS NULL THEN 'other_type'
        WHEN kind = 'sleep' AND NOT is_asleep THEN 'not_asleep'
        WHEN start_time IS NULL OR (kind = 'sleep' AND end_time IS NULL) THEN 'bad_time'
        WHEN kind = 'sleep' AND end_time <= start_time THEN 'bad_length'
        WHEN kind <> 'sleep' AND reading IS NULL THEN 'not_a_number'
        ELSE 'ok'
    END AS outcome,
    count(*) AS record_count,
    count(*) FILTER (
        kind <> 'sleep' AND unit IS DISTINCT FROM
            CASE kind WHEN 'resting_hr' THEN 'count/min' WHEN 'hrv' THEN 'ms' ELSE 'min' END
    ) AS odd_unit_count
FROM parsed_records
GROUP BY ALL

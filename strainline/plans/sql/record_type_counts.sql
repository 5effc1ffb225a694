SELECT
    grouping(record_type) = 1 AS is_total,
    record_type,
    count(*) AS record_count,
    count(DISTINCT subject_id) AS subject_count
FROM wearable_records
GROUP BY ROLLUP (record_type)

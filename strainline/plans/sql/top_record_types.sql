SELECT
    subject_id,
    CAST(row_number() OVER (
        PARTITION BY subject_id ORDER BY count(*) DESC, record_type NULLS LAST
    ) AS INT) AS type_rank,
    record_type,
    count(*) AS record_count
FROM wearable_records
GROUP BY subject_id, record_type
QUALIFY type_rank <= 20

-- Uses: calendar_spine
WITH missing AS (
    SELECT
        subject_id,
        local_date,
        local_date - CAST(row_number() OVER (PARTITION BY subject_id ORDER BY local_date) AS INT)
            AS gap
    FROM calendar_spine
    WHERE NOT observed
)
SELECT
    subject_id,
    local_date AS missing_date,
    min(local_date) OVER (PARTITION BY subject_id, gap) AS gap_start,
    count(*) OVER (PARTITION BY subject_id, gap) AS gap_days,
    count(*) OVER (PARTITION BY subject_id) AS subject_missing_days
FROM missing

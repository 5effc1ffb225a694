-- Uses: training_dataset
WITH aged AS (
    SELECT *, CAST(max(local_date) OVER () - local_date AS INT) AS days_stale FROM training_dataset
), latest AS (
    SELECT
        subject_id, local_date, checkin_id, risk_score, risk_level, days_stale,
        CAST(
            count(DISTINCT local_date) FILTER (risk_level = 'high' AND days_stale < 28) OVER subject
            AS INT
        ) AS recent_high_days
    FROM aged
    WINDOW subject AS (PARTITION BY subject_id)
    QUALIFY row_number() OVER (subject ORDER BY local_date DESC, checkin_id DESC) = 1
)
SELECT *, row_number() OVER (
    ORDER BY risk_score DESC, recent_high_days DESC, days_stale, subject_id
) AS attention_rank
FROM latest

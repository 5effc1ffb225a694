-- The greatest score of each subject and date, and its level.
-- Uses: training_dataset
SELECT
    subject_id,
    local_date,
    max(risk_score) AS risk_score,
    arg_max(risk_level, risk_score) AS risk_level
FROM training_dataset
GROUP BY ALL

-- Uses: training_dataset
WITH rated AS (
    SELECT subject_id, risk_score, if(readiness BETWEEN 1 AND 10, readiness, NULL) AS rating
    FROM training_dataset
)
SELECT
    risk_score,
    count(*) AS row_count,
    count(rating) AS rated_rows,
    avg(rating) AS mean_readiness,
    median(rating) AS median_readiness,
    avg(rating - own_mean) AS mean_personal_gap
FROM (SELECT *, avg(rating) OVER (PARTITION BY subject_id) AS own_mean FROM rated)
GROUP BY risk_score

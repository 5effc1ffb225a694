-- Uses: held_out_predictions
WITH ranked AS (
    SELECT
        model_name,
        risk_level = 'high' AS is_high,
        (rank() OVER rising + count(*) OVER rising) / 2 AS middle_rank,
        avg(if(is_high, 1, 0)) OVER falling AS precision_here
    FROM held_out_predictions
    WHERE risk_level IS NOT NULL
    WINDOW
        rising AS (PARTITION BY model_name ORDER BY round(p_high, 9)),
        falling AS (PARTITION BY model_name ORDER BY round(p_high, 9) DESC)
)
SELECT
    model_name,
    count(*) AS test_rows,
    count(*) FILTER (is_high) AS high_rows,
    (avg(middle_rank) FILTER (is_high) - (high_rows + 1) / 2) / nullif(test_rows - high_rows, 0)
        AS roc_auc,
    avg(precision_here) FILTER (is_high) AS average_precision
FROM ranked
GROUP BY model_name

-- Uses: metric_cells
WITH quartiles AS (
    SELECT
        subject_id,
        metric,
        quantile_cont(metric_value, 0.25) AS q1,
        quantile_cont(metric_value, 0.75) AS q3
    FROM metric_cells
    GROUP BY ALL
)
SELECT
    subject_id,
    local_date,
    metric,
    metric_value,
    q1 - 1.5 * (q3 - q1) AS low_fence,
    q3 + 1.5 * (q3 - q1) AS high_fence,
    metric_value < low_fence - 1e-9 OR metric_value > high_fence + 1e-9 AS unusual,
    CASE metric
        WHEN 'resting_hr' THEN metric_value NOT BETWEEN 30 AND 120
        WHEN 'sleep_hours' THEN metric_value NOT BETWEEN 1 AND 16
        ELSE false
    END AS implausible
FROM metric_cells
JOIN quartiles USING (subject_id, metric)
WHERE unusual OR implausible

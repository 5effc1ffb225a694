-- Uses: metric_cells
WITH tracked AS (
    SELECT *, list_reduce(
        list(metric_value) OVER (PARTITION BY subject_id, metric ORDER BY local_date),
        lambda baseline, x: baseline + 0.25 * greatest(-5, least(5, x - baseline))
    ) AS baseline
    FROM metric_cells
    WHERE metric_value IS NOT NULL AND metric IN ('resting_hr', 'hrv')
)
SELECT
    subject_id,
    metric,
    local_date,
    metric_value,
    metric_value - lag(baseline) OVER (PARTITION BY subject_id, metric ORDER BY local_date)
        AS deviation,
    baseline
FROM tracked

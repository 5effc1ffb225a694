-- Uses: metric_cells
SELECT
    local_date,
    metric,
    count(*) AS subject_count,
    avg(metric_value) AS mean_value,
    quantile_cont(metric_value, 0.25) AS p25,
    quantile_cont(metric_value, 0.5) AS p50,
    quantile_cont(metric_value, 0.75) AS p75
FROM metric_cells
WHERE metric_value IS NOT NULL
GROUP BY ALL

-- Uses: metric_cells
SELECT
    subject_id,
    column_name,
    count(amount) AS value_count,
    avg(amount) AS mean_value,
    if(column_name = 'local_date', NULL, stddev_samp(amount)) AS std_value,
    min(amount) AS min_value,
    quantile_cont(amount, 0.25) AS p25,
    quantile_cont(amount, 0.5) AS p50,
    quantile_cont(amount, 0.75) AS p75,
    max(amount) AS max_value
FROM (
    SELECT subject_id, metric AS column_name, metric_value AS amount FROM metric_cells
    UNION ALL
    SELECT subject_id, 'local_date', local_date - DATE '1970-01-01' FROM daily_history
)
GROUP BY subject_id, column_name

-- Uses: daily_metrics
SELECT
    metric,
    count(DISTINCT subject_id) AS subject_count,
    count(amount) AS value_count,
    avg(amount) AS mean_value,
    stddev_samp(amount) AS std_value,
    min(amount) AS min_value,
    quantile_cont(amount, 0.25) AS p25,
    quantile_cont(amount, 0.5) AS p50,
    quantile_cont(amount, 0.75) AS p75,
    max(amount) AS max_value
FROM unnest(['resting_hr', 'hrv', 'sleep_hours', 'workout_minutes']) metrics(metric)
LEFT JOIN (
    UNPIVOT daily_metrics ON resting_hr, hrv, sleep_hours, workout_minutes
    INTO NAME metric VALUE amount
) USING (metric)
GROUP BY metric

-- Uses: finite_days, metric_cells
SELECT
    later.subject_id,
    metric,
    lag_days,
    count(workout_minutes + metric_value) AS pair_count,
    nullif(corr(workout_minutes, metric_value), 'NaN') AS correlation
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7]) AS lag_days FROM metric_cells) later
LEFT JOIN finite_days earlier
    ON earlier.subject_id = later.subject_id AND earlier.local_date = later.local_date - lag_days
WHERE metric <> 'workout_minutes'
GROUP BY ALL

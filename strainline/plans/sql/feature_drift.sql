-- Uses: examples
WITH cells AS (
    SELECT feature, amount, split_name = 'train' AS trains
    FROM examples
    UNPIVOT INCLUDE NULLS (amount FOR feature IN (
        sleep_hours, hrv_diff_from_7d_mean, resting_hr_diff_from_7d_mean, workout_load_7d_sum,
        fatigue, soreness
    ))
), shares AS (
    SELECT
        *,
        count(amount) FILTER (trains) OVER up_to
            / nullif(count(amount) FILTER (trains) OVER whole, 0) AS train_share,
        count(amount) FILTER (NOT trains) OVER up_to
            / nullif(count(amount) FILTER (NOT trains) OVER whole, 0) AS test_share
    FROM cells
    WINDOW
        whole AS (PARTITION BY feature),
        up_to AS (PARTITION BY feature ORDER BY round(amount, 6))
)
SELECT
    feature,
    count(amount) FILTER (trains) AS train_values,
    count(amount) FILTER (NOT trains) AS test_values,
    count(*) FILTER (trains AND amount IS NULL) AS train_nulls,
    count(*) FILTER (NOT trains AND amount IS NULL) AS test_nulls,
    avg(amount) FILTER (trains) AS train_mean,
    avg(amount) FILTER (NOT trains) AS test_mean,
    max(abs(train_share - test_share)) AS ks_distance
FROM unnest([
    'sleep_hours', 'hrv_diff_from_7d_mean', 'resting_hr_diff_from_7d_mean', 'workout_load_7d_sum',
    'fatigue', 'soreness'
]) features(feature)
LEFT JOIN shares USING (feature)
GROUP BY feature

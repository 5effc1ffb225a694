-- Uses: metric_cells
WITH RECURSIVE clipped AS (
    SELECT subject_id, metric, 0 AS passes, list(metric_value) AS kept, count(*) AS value_count
    FROM metric_cells
    WHERE metric_value IS NOT NULL
    GROUP BY subject_id, metric
    UNION ALL
    SELECT subject_id, metric, passes + 1, remaining, value_count
    FROM (
        SELECT *, [x FOR x IN kept IF abs(x - centre) <= 3 * spread + 1e-9] AS remaining
        FROM (SELECT *, list_avg(kept) AS centre, list_stddev_samp(kept) AS spread FROM clipped)
    )
    WHERE len(kept) > 1 AND len(remaining) < len(kept)
)
SELECT
    subject_id,
    metric,
    passes AS rounds,
    len(kept) AS kept_count,
    value_count - len(kept) AS removed_count,
    list_avg(kept) AS mean_value,
    list_stddev_samp(kept) AS std_value,
    list_min(kept) AS min_value,
    list_max(kept) AS max_value
FROM clipped
QUALIFY passes = max(passes) OVER (PARTITION BY subject_id, metric)

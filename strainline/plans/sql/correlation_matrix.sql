-- Uses: metric_cells
SELECT
    subject_id,
    a.metric AS metric_a,
    b.metric AS metric_b,
    count(a.metric_value + b.metric_value) AS pair_count,
    nullif(corr(a.metric_value, b.metric_value), 'NaN') AS correlation
FROM metric_cells a
JOIN metric_cells b USING (subject_id, local_date)
GROUP BY ALL

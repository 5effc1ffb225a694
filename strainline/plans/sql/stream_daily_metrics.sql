-- Uses: contributions, daily_metrics
SELECT *
FROM daily_metrics
JOIN (
    SELECT subject_id, local_date, count(*) AS record_count, max(received_at) AS last_received_at
    FROM contributions
    GROUP BY ALL
) USING (subject_id, local_date)

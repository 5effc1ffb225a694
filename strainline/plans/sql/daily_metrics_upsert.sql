-- Uses: daily_metrics, finite_days
SELECT fresh.*, if(stored.subject_id IS NULL, 'inserted', 'updated') AS merge_action
FROM daily_metrics fresh
LEFT JOIN finite_days AS stored USING (subject_id, local_date)
UNION ALL
SELECT *, 'kept' FROM finite_days ANTI JOIN daily_metrics USING (subject_id, local_date)

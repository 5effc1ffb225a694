-- Uses: daily_metrics
SELECT * FROM daily_metrics

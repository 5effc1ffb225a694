-- Uses: held_out_predictions
SELECT
    model_name,
    threshold_percent,
    count(*) FILTER (risk_level = 'high' AND p_high >= threshold_percent / 100) AS caught,
    count(*) FILTER (risk_level <> 'high' AND p_high >= threshold_percent / 100) AS false_alarms,
    count(*) FILTER (risk_level = 'high') - caught AS missed,
    caught / greatest(caught + false_alarms, 1) AS "precision",
    caught / greatest(caught + missed, 1) AS recall
FROM (SELECT *, CAST(unnest(range(1, 100)) AS INT) AS threshold_percent FROM held_out_predictions)
GROUP BY model_name, threshold_percent

-- Uses: held_out_predictions
SELECT
    model_name,
    CAST(least(floor(p_high * 10), 9) AS INT) AS band,
    count(*) AS row_count,
    avg(p_high) AS mean_p_high,
    avg(if(risk_level = 'high', 1, 0)) AS high_share
FROM held_out_predictions
WHERE risk_level IS NOT NULL
GROUP BY ALL

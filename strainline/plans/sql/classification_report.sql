-- Uses: held_out_predictions
WITH levels AS (
    SELECT
        model_name,
        label,
        count(*) FILTER (risk_level = label AND predicted_level = label) AS hits,
        count(*) FILTER (risk_level = label) AS support,
        coalesce(hits / nullif(count(*) FILTER (predicted_level = label), 0), 0) AS p,
        coalesce(hits / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1,
        coalesce(count(*) FILTER (risk_level = predicted_level) / nullif(count(risk_level), 0), 0)
            AS accuracy
    FROM (SELECT *, unnest(['low', 'medium', 'high']) AS label FROM held_out_predictions)
    GROUP BY model_name, label
)
SELECT model_name, label, p AS "precision", r AS recall, f1, support, accuracy FROM levels
UNION ALL
SELECT model_name, 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT, max(accuracy)
FROM levels
GROUP BY model_name
UNION ALL
SELECT
    model_name,
    'weighted avg',
    sum(p * support) / greatest(sum(support), 1),
    sum(r * support) / greatest(sum(support), 1),
    sum(f1 * support) / greatest(sum(support), 1),
    sum(support)::BIGINT,
    max(accuracy)
FROM levels
GROUP BY model_name

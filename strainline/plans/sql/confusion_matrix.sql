-- Uses: held_out_predictions
WITH by_actual AS (
    SELECT
        model_name, risk_level AS truth, predicted_level AS guess, unnest([0, 1, 2]) AS actual_index
    FROM held_out_predictions
), cells AS (
    SELECT
        *,
        ['low', 'medium', 'high'][actual_index + 1] AS actual_level,
        unnest(['low', 'medium', 'high']) AS predicted_level,
        unnest([0, 1, 2]) AS predicted_index
    FROM by_actual
)
SELECT
    model_name, actual_level, predicted_level, actual_index, predicted_index,
    count(*) FILTER (truth = actual_level AND guess = predicted_level) AS row_count
FROM cells
GROUP BY ALL

-- Each stored classifier with every test row: the row's true level and what was predicted for it.
-- Uses: examples, saved_model_scoring
SELECT model_name, risk_level, predicted_level, coalesce(p_high, 0) AS p_high
FROM (SELECT DISTINCT model_name FROM saved_models)
LEFT JOIN examples ON split_name = 'test'
LEFT JOIN saved_model_scoring USING (model_name, checkin_id)

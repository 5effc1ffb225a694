-- Uses: saved_model_scoring
SELECT
    subject_id, model_name, local_date, checkin_id, predicted_level, p_high,
    count(*) OVER history AS matched_checkins
FROM saved_model_scoring
WINDOW history AS (PARTITION BY subject_id, model_name)
QUALIFY row_number() OVER (history ORDER BY local_date DESC, checkin_id DESC) = 1

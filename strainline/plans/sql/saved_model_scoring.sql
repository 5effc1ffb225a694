-- Uses: combined_dataset
WITH scores AS (
    SELECT
        model_name, subject_id, local_date, checkin_id, risk_level,
        intercept
            + w_sleep * coalesce(sleep_hours, fill_sleep)
            + w_hrv_diff * coalesce(hrv_diff_from_7d_mean, fill_hrv_diff)
            + w_resting_hr_diff * coalesce(resting_hr_diff_from_7d_mean, fill_resting_hr_diff)
            + w_load_7d * coalesce(workout_load_7d_sum, fill_load_7d)
            + w_fatigue * coalesce(fatigue, fill_fatigue)
            + w_soreness * coalesce(soreness, fill_soreness) AS score,
        exp(score - max(score) OVER (PARTITION BY model_name, checkin_id)) AS odds
    FROM combined_dataset
    JOIN (
        SELECT * FROM saved_models WHERE isfinite(COLUMNS(* EXCLUDE (model_name, risk_level)))
    ) ON true
)
SELECT
    model_name, subject_id, local_date, checkin_id,
    first(risk_level ORDER BY score DESC, risk_level) AS predicted_level,
    1 / sum(odds) AS p_predicted,
    sum(if(risk_level = 'high', odds, 0)) / sum(odds) AS p_high
FROM scores
GROUP BY ALL

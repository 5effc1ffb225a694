-- Uses: fired_rules
WITH rises AS (SELECT unnest([3, 5, 7, 10]) AS resting_hr_rise),
drops AS (SELECT *, unnest([3, 5, 7, 10]) AS hrv_drop FROM rises),
settings AS (SELECT *, unnest([90, 120, 150, 180]) AS load_limit FROM drops),
swept AS (
    SELECT
        settings.*,
        subject_id,
        risk_level,
        2 * (short_sleep::INT + high_fatigue::INT + high_soreness::INT)
            + if(resting_hr_diff_from_7d_mean > resting_hr_rise + 1e-9, 1, 0)
            + if(hrv_diff_from_7d_mean < -hrv_drop - 1e-9, 1, 0)
            + if(workout_load_3d_sum > load_limit + 1e-9, 2, 0) AS score,
        CASE WHEN score <= 2 THEN 'low' WHEN score <= 5 THEN 'medium' WHEN score > 5 THEN 'high' END
            AS new_level
    FROM settings
    LEFT JOIN fired_rules ON true
)
SELECT
    resting_hr_rise,
    hrv_drop,
    load_limit,
    count(*) FILTER (new_level = 'low') AS low_rows,
    count(*) FILTER (new_level = 'medium') AS medium_rows,
    count(*) FILTER (new_level = 'high') AS high_rows,
    count(*) FILTER (new_level <> risk_level) AS changed_rows,
    count(DISTINCT subject_id) FILTER (new_level = 'high') AS high_subjects
FROM swept
GROUP BY ALL

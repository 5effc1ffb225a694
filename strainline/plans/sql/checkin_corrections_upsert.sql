-- Uses: finite_checkins
SELECT
    subject_id, local_date, checkin_id, fatigue, soreness, readiness, bjj, lifting, intensity,
    entered_at,
    count(*) OVER same_day AS version_count
FROM finite_checkins
WHERE local_date IS NOT NULL
WINDOW same_day AS (PARTITION BY subject_id, local_date)
QUALIFY row_number() OVER (same_day ORDER BY entered_at DESC, checkin_id DESC) = 1

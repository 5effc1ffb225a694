-- Uses: finite_days, scored_dates
WITH weekly AS (
    SELECT
        subject_id,
        CAST(date_trunc('week', local_date) AS DATE) AS week_start,
        count(*) AS day_count,
        avg(resting_hr) AS mean_resting_hr,
        avg(hrv) AS mean_hrv,
        avg(sleep_hours) AS mean_sleep_hours,
        sum(workout_minutes) AS total_workout_minutes,
        count(*) FILTER (sleep_hours >= 7) AS sleep_goal_days,
        count(risk_score) AS scored_days,
        count(*) FILTER (risk_level = 'high') AS high_days
    FROM finite_days
    LEFT JOIN scored_dates USING (subject_id, local_date)
    GROUP BY ALL
)
SELECT
    this.* EXCLUDE (scored_days, high_days),
    this.total_workout_minutes - previous.total_workout_minutes AS load_change,
    this.scored_days,
    this.high_days
FROM weekly this
LEFT JOIN weekly previous
    ON previous.subject_id = this.subject_id AND previous.week_start = this.week_start - 7

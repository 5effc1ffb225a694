-- Uses: finite_days
SELECT
    subject_id,
    CAST(date_trunc('week', local_date) AS DATE) AS week_start,
    count(*) AS day_count,
    count(*) FILTER (exercise = 0) AS rest_days,
    sum(exercise) AS weekly_load,
    avg(exercise) / nullif(stddev_samp(exercise), 0) AS monotony,
    weekly_load * monotony AS strain
FROM (SELECT *, coalesce(workout_minutes, 0) AS exercise FROM finite_days)
GROUP BY subject_id, week_start

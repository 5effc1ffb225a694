SELECT
    subject_id,
    count(DISTINCT days.local_date) AS daily_rows,
    count(checkin_id) AS checkin_rows,
    count(checkin_id) FILTER (days.local_date IS NOT NULL) AS merged_rows,
    count(*) FILTER (checkin_id IS NULL) AS days_without_checkin,
    count(*) FILTER (days.local_date IS NULL) AS checkins_without_day
FROM daily_history AS days
FULL JOIN checkins USING (subject_id, local_date)
GROUP BY ALL

-- Uses: wearable_only_risk
SELECT
    risk_score,
    count(*) AS day_count,
    count(*) FILTER (EXISTS (
        SELECT 1 FROM checkins c WHERE c.subject_id = d.subject_id AND c.local_date = d.local_date
    )) AS rated_days,
    rated_days / day_count AS checkin_rate
FROM wearable_only_risk d
GROUP BY risk_score
